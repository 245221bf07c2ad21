"""DataFrame -> DataFrame operators for text, traffic and wide-table cells."""
