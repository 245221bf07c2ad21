import sys

from tallyloom.cli import main

sys.exit(main())
