"""Document operators against brute force on small tables, odd rows included."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from staylytics.llm import (
    decontamination, exact_dedup, language_id, language_model, packing, repeated_text, sharding, simhash,
)
from staylytics.llm.jobs import tokenizer_file

SCHEMA = "doc_id long, text string, lang string, kept string, print string, _key string, runs string"


def words(rng: random.Random, count: int) -> str:
    return " ".join("".join(rng.choice("abdeilmnorst") for _ in range(rng.randint(2, 8))) for _ in range(count))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Copies, near copies, shared passages, empty, null and long texts; one row comes twice, one has no id."""
    rng = random.Random(4)
    passage, base = words(rng, 60), words(rng, 300)
    made = [words(rng, rng.randint(1, 200)) for _ in range(40)]
    made += [base, base, base.replace(" ", "  "), base + " end", base.replace("a", "A", 3), "", None, " \t\n", "x", "é" * 99]
    made += [f"{words(rng, 20)} {passage} {words(rng, 20)}" for _ in range(5)] + [words(rng, 9000), passage * 3]
    rows = list(enumerate(made))
    return [*rows, rows[3], (None, words(rng, 30))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Columns beside id and text carry names that the operators use themselves."""
    return spark.createDataFrame([(i, t, "xx", "?", "?", "?", "?") for i, t in texts], SCHEMA).repartition(3).persist()


def test_copies_match_the_statement(docs, texts):
    found = exact_dedup.copy_report(docs).where("doc_id IS NOT NULL")
    db = duckdb.connect()
    db.execute("CREATE TABLE documents (doc_id BIGINT, text VARCHAR)")
    db.executemany("INSERT INTO documents VALUES (?, ?)", [t for t in texts if t[0] is not None])
    assert sorted(map(tuple, found.collect())) == sorted(db.execute(exact_dedup.COPY_REPORT_SQL).fetchall())
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({re.sub(r"[\x20\x09-\x0d]", "", t or "") for _, t in texts})


def test_small_filter_changes_nothing(docs):
    few, many = (sorted(map(str, exact_dedup.copy_report(docs, filter_bits=b).collect())) for b in (64, 1 << 20))
    assert few == many


def test_filter_grows_with_the_table_up_to_its_limit():
    sizes = [exact_dedup.filter_size(n) for n in (0, 1, 1000, 10**6, 10**12)]
    assert sizes == [16, 16, 1 << 14, 1 << 24, exact_dedup.MOST_FILTER_BITS]


def test_near_copies_match_all_pairs(docs, texts):
    prints = [(i, simhash.fingerprint(t)) for i, t in texts]
    parent = {p: p for _, p in prints}

    def root(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for a in parent:
        for b in parent:
            if (a ^ b).bit_count() <= 2:
                parent[root(a)] = root(b)
    names = defaultdict(list)
    for i, p in prints:
        names[root(p)] += [i] if i is not None else []
    want = Counter((i, f"{p:016x}", min(names[root(p)], default=None)) for i, p in prints)
    assert Counter(map(tuple, simhash.near_copy_groups(docs).collect())) == want


def test_one_document_of_each_group_stays(spark):
    """Rows without an id and rows that share one are told apart by their text."""
    rng = random.Random(6)
    a, b, c = (words(rng, 400) for _ in range(3))
    rows = [(3, a), (None, a + " "), (None, a.upper()), (7, a + "\n"), (7, b), (9, b + " "), (None, c), (None, c + " "), (3, c + "\t")]
    docs = spark.createDataFrame([(i, t, t[:5]) for i, t in rows], "doc_id long, text string, _other string")
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"], r["text"]) for r in kept.collect()) == sorted([(3, a), (7, b), (3, c + "\t")])


def test_dense_fingerprints_keep_their_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE_ROWS", 4)  # full tiles have many parts, in several slices
    rng = np.random.default_rng(0)
    values = np.concatenate([[1 << i for i in range(63)], rng.integers(-(1 << 62), 1 << 62, 200)]).tolist()
    found = simhash.linked_fingerprints(spark.createDataFrame([(v,) for v in values], "print long"), 2).collect()
    assert len({r["a"] for r in found} | {r["b"] for r in found}) == 63


def assert_repeats_match_brute_force(docs, texts):
    seen, want = {}, {}
    for i, text in sorted({t for t in texts}, key=lambda t: (t[0] is not None, t[0] or 0)):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            if seen.setdefault(data[at : at + 100], (i, at)) != (i, at):
                gone[at : at + 100] = True
        kept = bytes(np.frombuffer(data, np.uint8)[~gone])
        spans = int((gone & ~np.concatenate([[False], gone[:-1]])).sum()) if len(data) else 0
        want[i] = (len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())
    found = repeated_text.remove_repeats(docs).collect()
    assert len(found) == len(texts) and {r["doc_id"]: tuple(r)[1:] for r in found} == want


def test_repeats_match_brute_force(docs, texts):
    assert_repeats_match_brute_force(docs, texts)


def test_common_lines_match_brute_force(spark):
    """Lines of several lengths in ever new surroundings, of which some repeat for a few bytes."""
    rng = random.Random(8)
    lines = [words(rng, 40)[:n] for n in (40, 67, 97, 130)]
    texts = []
    for i in range(240):
        beside = [words(random.Random(rng.randrange(60)), 12) for _ in range(2)]
        texts.append((i, beside[0] + lines[i % 4] + beside[1]))
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    assert_repeats_match_brute_force(docs.repartition(2), texts)
    prepared = repeated_text._phrases(docs.coalesce(1)).groupBy("trigger").count().agg(F.max("count")).first()[0]
    assert prepared <= repeated_text.CROWD + 10


def test_phrases_with_equal_short_hashes_stay_apart(spark):
    """The two texts, made up for the test, share a trigger and their 32-bit xxHash, but no string of 100 bytes."""
    line = "Opening hours are from nine to five, on Sundays from ten to four; ask at the desk for a "
    docs = spark.createDataFrame([(1, line + "401309035301"), (2, line + "043916540255")], "doc_id long, text string")
    assert [r["n_removed"] for r in repeated_text.remove_repeats(docs).collect()] == [0, 0]


def test_packing_places_every_token_once(docs, texts):
    tokenizer = Tokenizer.from_str(tokenizer_file())
    rows = packing.pack(docs, tokenizer_file(), capacity=256).collect()
    total = sum(len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for _, t in texts)
    assert sum(r["length"] for r in rows) == total
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for pieces in sequences.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [at for at, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert len(sequences) <= total / 256 + 2


def test_tokens_are_those_of_the_vocabulary():
    tokenizer = Tokenizer.from_str(tokenizer_file())
    fast = packing.TokenBytes(tokenizer_file())
    for text in ["", " ", "a  b \n\n c", "it's we'll", " lead", "trail ", "a\n b\t c", "ß漢 x²½ !?", "<|endoftext|>", "a  <|endoftext|> b", "a<|endoftext|>b c", "a \n b"]:
        assert np.frombuffer(fast.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_shards_are_even_and_gapless(spark, docs):
    many = spark.range(4000).select("id", F.repeat(F.lit("x"), (F.col("id") % 50).cast("int")).alias("text"))
    rows = sharding.shard_by_bytes(many, shards=8, id_column="id").collect()
    sizes, slots = Counter(), defaultdict(list)
    for r in rows:
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert len(rows) == 4000 and max(sizes.values()) - min(sizes.values()) <= 110
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_by_bytes(docs).count() == docs.count()


def test_shards_hold_whole_documents(spark, docs, scratch_dir):
    dealt = sharding.write_shards(docs.withColumn("shard", F.lit("old")), f"{scratch_dir}/shards", shards=3)
    assert dealt.columns == [*docs.columns, "size", "shard", "slot"]
    assert sorted(map(str, dealt.select(docs.columns).collect())) == sorted(map(str, docs.collect()))
    assert all(r["size"] == len((r["text"] or "").encode()) + 1 for r in dealt.collect())
    assert {f for f in os.listdir(f"{scratch_dir}/shards") if "=" in f} == {"shard=0", "shard=1", "shard=2"}
    assert sharding.write_shards(docs.limit(0), f"{scratch_dir}/none").count() == 0


def test_languages_of_held_out_texts(spark, data_dir):
    table = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    model = language_id.train(table.where("doc_id % 4 != 0"))
    held = table.where("doc_id % 4 = 0").select("lang", language_id.language_of(F.col("text"), model).alias("p")).collect()
    assert sum(r["lang"] == r["p"]["lang_pred"] for r in held) > 0.95 * len(held)
    assert [language_id.predict(t, model, {})[0] for t in (None, "", "12 $$", "½")] == ["und"] * 4


def test_languages_with_little_text_win_nothing(spark, data_dir):
    """The languages xa to xc are made up: without a text, without a word and with one short text."""
    table = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet")).select("lang", "text").limit(400)
    few = spark.createDataFrame([("xa", None), ("xb", "12"), ("xc", "Zq vlk")], "lang string, text string")
    model = language_id.train(table.union(few))
    assert not {"xa", "xb"} & set(model.languages) and "xc" in model.languages
    found = [(r["lang"], language_id.predict(r["text"], model, {})[0]) for r in table.where("length(text) > 20").collect()]
    assert sum(a == b for a, b in found) > 0.95 * len(found)
    assert language_id.predict("unheardof wordings brontiferous", model, {})[0] != "xc"


def test_unlabelled_documents_stay(spark):
    docs = spark.createDataFrame([(1, "Some text", None), (2, "12 !", None), (3, None, None), (4, "漢", None)],
                                 "doc_id long, text string, lang string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()) == [1, 4]


def test_the_prediction_decides_which_documents_stay(spark):
    """Two made-up languages; a text of both in equal parts is in neither."""
    rows = [(i, text, lang) for i in range(0, 40, 2) for i, text, lang in ((i, "oro bolo moro", "xa"), (i + 1, "iti siti kiti", "xb"))]
    docs = spark.createDataFrame([*rows, (90, "oro bolo", None), (91, "iti kiti", None), (92, "?", "xa")], "doc_id long, text string, lang string")

    def kept(**choice):
        return {r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, docs, "", **choice).collect()}

    assert kept() == {*range(40), 90, 91}
    assert kept(languages=["xb"]) == {*range(1, 40, 2), 91}


def test_pipeline_from_end_to_end(spark, scratch_dir):
    rng = random.Random(5)
    texts = [words(rng, 400) for _ in range(12)]
    item = words(rng, 40)
    rows = [*enumerate(texts), (20, texts[3] + " "), (21, texts[4] + " more"), (22, f"{texts[5][:300]} {item} {words(rng, 50)}"), (23, None), (24, "12 !")]
    spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id long, text string, lang string").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, scratch_dir)
    found = {r["doc_id"] for r in packed.select("doc_id").distinct().collect()}
    # Of equal texts the longest stays; 21 is a near copy of 4.
    assert found == {*range(12), 20} - {3}


def test_edited_items_are_found_and_others_left_alone():
    rng = random.Random(2)
    items = [(i, words(rng, rng.randint(10, 60))) for i in range(60)] + [(60, "too short"), (61, "")]
    index = decontamination.LeakIndex(items)
    number = decontamination._WordNumbers(index.vocabulary)
    for i, text in items[:60]:
        edited = text.split()
        for _ in range(len(edited) // 10):
            edited[rng.randrange(len(edited))] = "new"
        found = index.search([np.array([number[w] for w in x.split()], np.int32) for x in (
            f"{words(rng, 50)} {' '.join(edited)} {words(rng, 50)}", words(rng, 300), "")])
        assert [h[0] for h in found[0]] == [i] and found[1:] == [[], []]


def test_long_items_are_found_wherever_they_are_edited():
    rng = random.Random(3)
    items = [words(rng, 300).split() for _ in range(12)]
    index = decontamination.LeakIndex([(i, " ".join(item)) for i, item in enumerate(items)])
    number = decontamination._WordNumbers(index.vocabulary)
    for edited in (range(60), range(240, 300), range(0, 300, 5)):
        texts = [["new" if at in edited else w for at, w in enumerate(item)] for item in items]
        found = index.search([np.array([number[w] for w in [*words(rng, 30).split(), *t, "end"]], np.int32) for t in texts])
        assert [[(h[0], h[2], h[3]) for h in hits] for hits in found] == [[(i, 60, 300)] for i in range(12)]


def test_leaks_of_odd_rows(spark, docs, texts):
    items = spark.createDataFrame([(1, texts[5][1]), (2, None), (3, texts[50][1])], "item_id long, text string")
    found = docs.select("doc_id", F.explode(decontamination.leaks_in(F.col("text"), items)).alias("x")).select("doc_id", "x.*")
    assert (50, 3) in {(r["doc_id"], r["item_id"]) for r in found.collect()}
    assert docs.select(F.size(decontamination.leaks_in(F.col("text"), items.limit(0))).alias("n")).agg(F.max("n")).first()[0] == 0


def test_word_probabilities_sum_to_one(docs, texts, monkeypatch):
    monkeypatch.setattr(language_model, "SHORTLIST", 50)
    monkeypatch.setattr(language_model, "LOCAL_WORDS", 400)
    counts = language_model.count_words(docs).persist()
    model = language_model.train(docs, language_model.untrained(counts))
    scorer = language_model.Scorer(model)
    state = model.context[0, 3] + model.context[1, 7]
    classes = np.exp(model.target @ state + model.bias - scorer.normalisers[3, 7])
    assert classes.sum() == pytest.approx(1, abs=1e-4)
    own = counts.orderBy(F.desc("n"), "word").collect()[50:]
    assert sum(r["n"] + 1 for r in own) + 1 == model.rest
    rows = {r["doc_id"]: r for r in language_model.score(docs, model, counts).collect()}
    seen = Counter(w for _, t in texts for w in [*language_model.tokens(t), b""])
    for i, text in texts:
        tokens = [*language_model.tokens(text), b""]
        base = sum(np.log10((seen[w] + 1) / (seen.total() + len(seen) + 1)) for w in tokens)
        assert rows[i]["n_known"] == rows[i]["n_tokens"] == len(tokens) and rows[i]["base_score"] == pytest.approx(base)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    for operator in (exact_dedup.copy_report, exact_dedup.drop_copies, simhash.near_copy_groups, simhash.drop_near_copies, repeated_text.remove_repeats,
                     sharding.shard_by_bytes, lambda d: packing.pack(d, tokenizer_file()),
                     lambda d: language_model.fit_and_score(d, d)):
        assert operator(none).count() == 0
    assert language_id.train(none).languages == []
    assert all(abs(r["score"]) < 1e-3 for r in language_model.fit_and_score(none, docs).collect())
