"""Operators against brute force on small made-up tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyloom.llm import decontamination, exactdedup, languages, mixing, neardups, sharding, substrings, tokenfiles, toxicity, urls, workers

from .helpers import ODD, documents, prose

WORDS = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
PLAIN = re.compile("[^\x20\x09-\x0d]+")


def lower(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


@pytest.fixture(scope="module")
def odd(spark):
    return documents(spark, ODD)


def test_shards_hold_nearly_equal_bytes_and_gapless_slots(spark, odd):
    texts = [prose(i, 20 + i % 50) for i in range(400)] + ["same text"] * 30
    rows = sharding.shard_by_bytes(documents(spark, texts), 4).collect()
    sizes = Counter()
    for r in rows:
        sizes[r["shard"]] += r["size"]
        assert r["size"] == len(texts[r["doc_id"]]) + 1 and r["text_crc32"] == zlib.crc32(texts[r["doc_id"]].encode())
    assert max(sizes.values()) - min(sizes.values()) < 0.1 * sum(sizes.values()) / 4
    assert sorted((r["shard"], r["slot"]) for r in rows) == [(s, i) for s in range(4) for i in range(sum(r["shard"] == s for r in rows))]
    assert len({r["shard"] for r in rows if r["doc_id"] >= 400}) == 1
    assert sharding.shard_by_bytes(odd).count() == len(ODD)
    assert sharding.shard_by_bytes(odd.limit(0)).count() == 0


def test_large_groups_of_equal_texts_stay_whole(spark):
    """Groups of a quarter to nine tenths of a shard stay whole; one of two shards is parted."""
    texts = [prose(i, 40) for i in range(800)]
    shard_size = sum(len(t) + 1 for t in texts) / 4
    texts += [t for n, share in enumerate((0.25, 0.3, 0.9, 2)) for t in [f"group {n} " + "x" * 991] * round(share * shard_size / 1000)]
    rows = sharding.shard_by_bytes(documents(spark, texts), 8).collect()
    held, sizes, slots = {}, Counter(), {}
    for r in rows:
        held.setdefault(texts[r["doc_id"]], set()).add(r["shard"])
        sizes[r["shard"]] += r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert {t[:7] for t, shards in held.items() if len(shards) > 1} == {"group 3"}
    assert len(rows) == len(texts) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(sizes) == 8 and max(sizes.values()) - min(sizes.values()) < 0.1 * sum(sizes.values()) / 8


def test_url_rules(spark):
    cases = {
        "https://a.example.org/es/1": ("example.org/es/", "block"),
        "https://EXAMPLE.ORG/en/12?x": ("example.org/en/1", "block"),
        "https://example.org/EN/1": ("org/", "allow"),
        "http://myexample.org/es/": ("org/", "allow"),
        "http://x.com/de/#a": ("com/de/", "block"),
        "http://x.com/de": (None, None),
        "http://x.net/a/login/b": (None, "block"),
        "http://org?/": (None, None),
        "no scheme org/": (None, None),
        None: (None, None),
    }
    df = spark.createDataFrame([(u,) for u in cases] * 2, "url string")
    found = {r["url"]: (r["rule"], r["verdict"]) for r in urls.judge_urls(df).collect()}
    assert {u: found.get(u, (None, None)) for u in cases} == cases
    assert urls.judge_urls(df.limit(0)).count() == 0


def test_exact_duplicates(spark, odd):
    texts = [*ODD, "Word", prose(1, 60).upper()]
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(lower(t), []).append(i)
    # A trie of a few bytes gives up its subtrees again and again.
    for limit in (1 << 20, 40):
        for i, r in by_id(exactdedup.exact_duplicates(documents(spark, texts), trie_bytes=limit)).items():
            own = groups[lower(texts[i])]
            assert (r["keep_id"], r["group_size"], r["kept"]) == (max(own), len(own), i == max(own))
            assert bytes(r["digest"]) == hashlib.sha256(lower(texts[i]).encode()).digest()
    assert exactdedup.exact_duplicates(odd.limit(0)).count() == 0


def test_tries_take_no_more_memory_than_they_count():
    tracemalloc.start()
    trie = exactdedup.Trie(exactdedup._merge_owners(True))
    before = tracemalloc.get_traced_memory()[0]
    for i in range(50_000):
        trie.put(hashlib.md5(str(i).encode()).hexdigest()[:20].encode(), (i + 1000, 1))
    held = tracemalloc.get_traced_memory()[0] - before
    tracemalloc.stop()
    assert held <= trie.size <= 1.5 * held
    assert len(list(trie.take_all())) == 50_000 and trie.size == 0


def test_decontamination_by_several_automata(spark, odd, monkeypatch):
    items = [prose(50 + i, 14) for i in range(30)] + ["Short item", "one", "", None, prose(50, 14) + " tail"]
    texts = [*ODD, "x " + items[0].upper() + " y", "a short ITEM, one", " ".join(items[1].split()[2:13]), items[2] + " " + items[3]]
    wins = {}
    for i, t in enumerate(items):
        w = WORDS.findall(lower(t))
        n = min(10, len(w))
        for k in range(len(w) - n + 1 if n else 0):
            wins.setdefault(tuple(w[k : k + n]), set()).add(str(i))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for limit in (decontamination.AUTOMATON_WORDS, 250):
        monkeypatch.setattr(decontamination, "AUTOMATON_WORDS", limit)
        found = {r["row"]["doc_id"]: r for r in decontamination.find_contamination(documents(spark, texts), benchmark, ["doc_id", "row"]).collect()}
        for i, t in enumerate(texts):
            w = WORDS.findall(lower(t))
            hit, names = set(), set()
            for n in {len(k) for k in wins}:
                for k in range(len(w) - n + 1):
                    if (own := wins.get(tuple(w[k : k + n]))) is not None:
                        names |= own
                        hit |= set(range(k, k + n))
            spans = found[i]["spans"]
            assert {x for a, b in zip(spans[::2], spans[1::2]) for x in range(a, b)} == hit
            assert found[i]["items"] == sorted(names) and found[i]["n_words"] == len(w)
    clean = decontamination.decontaminated(documents(spark, texts), benchmark, most_covered=1.0)
    assert clean.columns == odd.columns and by_id(clean)[10]["text"] == "x  y"
    assert decontamination.decontaminated(odd.limit(0), benchmark.limit(0)).count() == 0


def test_larger_benchmarks_read_the_corpus_no_more_often(spark, monkeypatch):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    items = [prose(100 + i, 30, 200) for i in range(60)]
    texts = [prose(i, 300, 200) for i in range(40)] + [prose(i, 50, 200) + " " + items[i] for i in range(20)]
    docs = documents(spark, texts)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for limit, times in ((3000, 1), (500, 2), (150, 2)):
        monkeypatch.setattr(decontamination, "AUTOMATON_WORDS", limit)
        before = read.value
        found = decontamination.find_contamination(docs.mapInArrow(counted, docs.schema), benchmark, ["doc_id"]).collect()
        assert {r["row"]["doc_id"]: r["items"] for r in found if r["items"]} == {40 + i: [str(i)] for i in range(20)}
        assert len(found) == 60 and read.value - before == times * 60


def test_repeated_passages(spark, odd):
    shared = prose(9, 50)
    texts = [*ODD, prose(3, 30) + " " + shared, shared + "  " + prose(4, 30), prose(5, 80)]
    split = [PLAIN.findall(t or "") for t in texts]
    count = Counter(tuple(w[i : i + 35]) for w in split for i in range(len(w) - 34))
    found = {r["row"]["doc_id"]: r for r in substrings.without_repeats(documents(spark, texts), ["doc_id"], sieve_bits=12).collect()}
    for i, w in enumerate(split):
        gone = {j for k in range(len(w) - 34) if count[tuple(w[k : k + 35])] > 1 for j in range(k, k + 35)}
        assert (found[i]["n_words"], found[i]["n_removed"]) == (len(w), len(gone))
        assert found[i]["text"] == " ".join(x for j, x in enumerate(w) if j not in gone)
    assert substrings.without_repeats(odd.limit(0), ["doc_id"]).count() == 0


def test_near_duplicates(spark, odd):
    base = prose(7, 200).split()
    copies = [" ".join(base[:k] + ["changed"] + base[k + 1 :]) for k in range(0, 200, 4)]
    texts = [*ODD, *copies, *(prose(100 + i, 150) for i in range(20))]
    found = by_id(neardups.near_duplicates(documents(spark, texts)))
    assert {found[i]["class_id"] for i in range(10, 60)} == {10} and found[10]["class_size"] == 50
    assert [found[i]["class_id"] for i in (0, 1, 2, 3, 4, 6, 7)] == [0, 0, 0, 3, 3, 6, 6]
    assert all(found[i]["class_id"] == i for i in range(60, 80))
    assert neardups.one_of_each(odd.union(odd)).count() == len({r["class_id"] for r in neardups.near_duplicates(odd).collect()})
    assert neardups.near_duplicates(odd.limit(0)).count() == 0


def test_signatures_estimate_weighted_similarity():
    shingle = np.arange(1, 61, dtype=np.uint64)
    a, b = np.full(60, 6), np.where(np.arange(60) < 30, 6, 2)
    signed = neardups.bag_signatures(np.repeat([0, 1], 60), np.tile(shingle, 2), np.concatenate([a, b]), 2, 4000)
    want = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    assert abs((signed[0] == signed[1]).mean() - want) < 0.04


def test_language_mixture(spark):
    # Invented languages: words of different letters.
    kinds = {"xa": "abcde", "xb": "opqrs"}
    make = lambda letters, seed, n: " ".join("".join(np.random.default_rng((seed, i)).choice(list(letters), 5)) for i in range(n))
    rows = [(i, make(kinds[k], i, 60), k) for i, k in enumerate(["xa", "xb"] * 20)]
    model = languages.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    mixed = make("abcde", 99, 60) + " " + make("opqrs", 98, 20)
    judged, share = model.judge(pa.array([mixed, None, "", "12 !", make("opqrs", 97, 5)]), 4.0)
    assert judged == ["xa", "und", "und", "und", "xb"] and abs(share[0] - 0.75) < 0.05 and share[1] == 0
    assert languages.learn_languages(spark.createDataFrame([], "text string, lang string")).judge(pa.array(["a"]), 4.0)[0] == ["und"]
    assert languages.in_known_languages(documents(spark, ODD)).count() > 0


def test_toxicity_finds_held_out_rude_texts(spark):
    # Made-up texts; "grumbleknot" stands in for an insult.
    texts = [prose(i, 80, 200) + (" you grumbleknot" * 2 if i % 4 == 0 else "") for i in range(400)] + [None, ""]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    rows = [r for r in toxicity.score_toxicity(documents(spark, texts), labels).collect()]
    held = [r for r in rows if r["held_out"] and r["doc_id"] < 400]
    assert len(rows) == 402 and held and all(r["predicted"] == int(r["doc_id"] % 4 == 0) for r in held)
    none = toxicity.score_toxicity(documents(spark, texts[:3]), labels.limit(0)).collect()
    assert len(none) == 3 and all(0 <= r["score"] <= 1 for r in none)


def test_toxicity_tells_a_rare_insult_from_words_with_similar_hashes(spark):
    # Made-up texts; "grumbleknot" stands in for an insult.  The hashes of the other four words end in the same 18 bits.
    alike = ["v123549", "v2120529", "v2135470", "v2168970"]
    texts = [f"{prose(i, 80, 100_000)} {'grumbleknot' if i % 4 == 0 else alike[i // 4 % 4]} {prose(-i - 1, 9, 100_000)}" for i in range(600)]
    docs, labels = documents(spark, texts), spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)], "doc_id long, toxic int")
    held = [r for r in toxicity.score_toxicity(docs, labels).collect() if r["held_out"]]
    assert held and all(r["predicted"] == int(r["doc_id"] % 4 == 0) for r in held)

    weights = toxicity.learn_toxicity(docs, labels)
    assert weights.count() > 3
    in_tasks, joined = (by_id(toxicity.likelihood_ratios(docs, weights, held=n)) for n in (1 << 20, 0))
    assert len(joined) == 600 and all(abs(r["ratio"] - joined[i]["ratio"]) < 1e-9 for i, r in in_tasks.items())


def test_mix_meets_its_targets(spark, odd):
    texts = [prose(i, 1 + i * 7 % 90) for i in range(300)]
    docs = documents(spark, texts + [None, ""]).drop("size")
    placed, mix = mixing.mix_sources(docs, block_words=50)
    targets = {r["source"]: (r["target"], r["source_size"]) for r in placed.collect()}
    taken = placed.join(mix.groupBy("rank").agg(F.sum("words").alias("taken")), "rank").collect()
    got = Counter()
    for r in taken:
        got[r["source"]] += r["taken"]
        assert r["taken"] <= 2 * r["size"]
    total = sum(len(t.split()) for t in texts)
    assert abs(sum(t for t, _ in targets.values()) - 1.5 * total) < 1
    assert all(abs(got[s] - t) <= 1 and t <= 2 * n for s, (t, n) in targets.items())
    assert mix.count() == mix.select("position", "rank", "pass").distinct().count()
    clashing = odd.withColumns({c: F.lit(1) for c in ("_id", "position", "copies", "rank", "row")})
    assert mixing.mixed_documents(clashing).columns == clashing.columns and mixing.mixed_documents(clashing).count() > 0
    copies = mixing.mixed_documents(odd.union(odd))
    assert copies.columns == odd.columns and copies.count() > 0
    assert mixing.mixed_documents(odd.limit(0)).count() == 0


def test_every_slot_of_the_mix_reads_one_block(spark):
    docs = documents(spark, [prose(i, 20 + i * 7 % 90) for i in range(300)]).drop("size")
    placed, mix = mixing.mix_sources(docs, block_words=50)
    rows = {r["rank"]: r for r in placed.collect()}
    slots, first, read = {}, {}, Counter()
    for r in mix.collect():
        source, words = slots.get(r["position"], (rows[r["rank"]]["source"], 0))
        assert source == rows[r["rank"]]["source"]
        slots[r["position"]] = source, words + r["words"]
        copy = r["rank"], r["pass"]
        first[copy] = min(first.get(copy, r["position"]), r["position"])
        read[copy] += r["words"]
    assert sorted(slots) == list(range(len(slots)))
    targets = {r["source"]: r["target"] for r in rows.values()}
    for source, target in targets.items():
        sizes = [n for s, n in slots.values() if s == source]
        assert max(sizes) - min(sizes) <= 1
        for n in range(1, len(slots)):
            assert abs(sum(slots[i][0] == source for i in range(n)) - n * target / sum(targets.values())) < 4
    order = sorted((first[c], c[0]) for c, n in read.items() if 2 * n >= rows[c[0]]["size"])
    assert [r["doc_id"] for r in mixing.mixed_documents(docs, block_words=50).collect()] == [rows[rank]["doc_id"] for _, rank in order]


def test_elias_fano():
    for values in ([], [0], [5, 5, 5], [0, 1, 2**40], list(np.cumsum(np.random.default_rng(3).integers(0, 900, 5000)))):
        coded = tokenfiles.EliasFano(tokenfiles.EliasFano.encode(np.array(values, np.uint64)))
        assert coded.values().tolist() == values
        assert [coded[i] for i in range(0, len(values), 7)] == values[::7]
        assert all(coded.part(i, min(i + 333, len(values))).tolist() == values[i : i + 333] for i in range(0, len(values), 97))


def test_boundaries_are_read_in_parts(monkeypatch):
    sizes = np.random.default_rng(4).integers(1, 9, 10_000)
    ends, ids = np.cumsum(sizes), np.arange(sizes.sum()) % 50_000
    block = tokenfiles.pack_block(np.arange(10_000), 0, ends, ids)
    decoded = []
    part = tokenfiles.EliasFano.part
    monkeypatch.setattr(tokenfiles.EliasFano, "part", lambda self, a, b: decoded.append(b - a) or part(self, a, b))
    batch = pa.RecordBatch.from_arrays([pa.array([block])], ["content"])
    found = pa.Table.from_batches(tokenfiles._read_documents([batch]))
    assert decoded[0] == 10_000 and len(decoded) > 2 and max(decoded[1:]) <= tokenfiles.READ_DOCUMENTS  # ids first, then boundaries
    assert found["start"].to_pylist() == (ends - sizes).tolist() and found["n_tokens"].to_pylist() == sizes.tolist()


def test_token_files_round_trip(spark, odd):
    from tokenizers import Tokenizer

    name = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(name)
    start = 0
    found = by_id(tokenfiles.tokenized(odd))
    for i, t in enumerate(ODD):
        ids = [*whole.encode(t or "", add_special_tokens=False).ids, 1]
        assert (found[i]["start"], found[i]["n_tokens"]) == (start, len(ids))
        assert found[i]["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert tokenfiles.tokenized(odd.limit(0)).count() == 0


def test_many_token_files_of_one_task(spark, tmp_path):
    """Every document is a file of its own, 1,100 from one task; file names do not sort like that."""
    name = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.range(1100).select(F.col("id").alias("doc_id"), F.concat(F.lit("word "), F.repeat(F.lit("x "), (F.col("id") % 7).cast("int"))).alias("text"))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokenfiles, "slices", lambda batches, most: (b.slice(i, 1) for b in batches for i in range(b.num_rows)))
        tokenfiles.write_token_files(docs.coalesce(1), f"{tmp_path}/files", name, by_word=True, file_tokens=1)
    assert len([f for f in os.listdir(f"{tmp_path}/files") if f.startswith("part-00000")]) >= 1100
    start = 0
    for i, r in sorted(by_id(tokenfiles.read_token_files(spark, f"{tmp_path}/files")).items()):
        assert r["start"] == start, i
        start += r["n_tokens"]


def test_token_files_keep_the_order_of_rows(spark, tmp_path):
    docs = documents(spark, [prose(i, 5 + i) for i in range(60)] + [None]).withColumn("doc_id", F.expr("IF(doc_id % 9 = 0, NULL, doc_id)"))
    mixed = docs.union(docs).repartition(5).orderBy(F.xxhash64("text", "shard"), "doc_id")
    mixed.write.parquet(f"{tmp_path}/mixed")
    written = [r["doc_id"] for r in mixed.collect()]
    again = spark.read.parquet(f"{tmp_path}/mixed")
    found = tokenfiles.tokenized(again, order=tokenfiles.row_order(again)).orderBy("start").collect()
    assert [r["doc_id"] for r in found] == written
    assert [r["doc_id"] for r in tokenfiles.tokenized(docs, order=tokenfiles.row_order(docs)).orderBy("start").collect()] == [r["doc_id"] for r in docs.collect()]


def test_a_worker_keeps_only_what_it_used_last():
    made = []

    def maker(name):
        return lambda: made.append(name) or name

    assert [workers.reused(k, maker(k)) for k in ("a", "a", "b", "b", "a")] == ["a", "a", "b", "b", "a"]
    assert made == ["a", "b", "a"] and len(workers._held) == 1
