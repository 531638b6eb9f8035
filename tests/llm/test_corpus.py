"""Corpus operators against brute force, exact round trips and held-out accuracy, on rows made up here."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from courtside.llm import (
    exact_dedup,
    language,
    mixing,
    near_dedup,
    packing,
    quality_model,
    repetition,
    token_files,
    toxicity,
)
from courtside.llm.tokens import TextEncoder, default_tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# The last two columns have names that operators use for their own results.
SCHEMA = "doc_id bigint, text string, source string, score string, hash int"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(n)]
    return " ".join(w + ("." if i % 7 == 6 else "") for i, w in enumerate(words))


ODD_TEXTS = [
    None, "", " \t\n ", "one", "One  two\tthree", "é", "a\n\na\n", prose(1, 300), prose(1, 300), prose(2, 30_000),
    "<|endoftext|> don't 　 x\x1c y", "x " * 400, prose(3, 80) + "\n" + prose(4, 60),
]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, [None, "b", "a"][i % 3], "s", 1) for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[7], (None, prose(5, 20), None, "s", 1), (None, None, None, "s", 1)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def reference_ids(text, end_id):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [end_id]


def test_encoding_by_piece_equals_encoding_whole():
    encoder = TextEncoder(default_tokenizer_file())
    name = "<|endoftext|>"
    texts = [*ODD_TEXTS, name, f"{name} a b", f"a b{name}", f"one {name}\n two{name}{name} three", "<|endoftext|", prose(6, 50) + name + prose(7, 50)]
    for text, raw in zip(texts, encoder.encode(texts)):
        assert [*np.frombuffer(raw, "<u4"), 1] == reference_ids(text, 1)


def test_packing_covers_every_id_once(odd, empty):
    pieces = packing.pack_sequences(odd, default_tokenizer_file(), 1, 64).collect()
    spans = sorted((p["sequence_id"] * 64 + p["offset"], p["length"]) for p in pieces)
    assert all(a + n == b for (a, n), (b, _) in zip(spans, spans[1:])) and spans[0][0] == 0
    for i, text in enumerate(ODD_TEXTS):
        own = sorted((p["sequence_id"], p["offset"], bytes(p["ids"])) for p in pieces if p["doc_id"] == i)
        # The row with id 7 stands in the table twice.
        ids = np.array(reference_ids(text, 1), "<u4").tobytes() * (2 if i == 7 else 1)
        assert b"".join(raw for *_, raw in own) == ids
    whole = packing.assemble_sequences(packing.pack_sequences(odd, default_tokenizer_file(), 1, 64)).collect()
    sizes = {r["sequence_id"]: len(r["ids"]) // 4 for r in whole}
    assert all(n == 64 for s, n in sizes.items() if s != max(sizes))
    assert packing.pack_sequences(empty, default_tokenizer_file(), 1).count() == 0


@pytest.mark.parametrize("width", [1, 7, 16, 17, 32])
def test_bit_packing_round_trip_and_random_access(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 1003, dtype=np.uint64)
    packed = token_files.pack_bits(ids, width)
    assert len(packed) == -(-1003 * width // 8)
    assert (token_files.unpack_bits(packed, width, 0, 1003) == ids).all()
    assert (token_files.unpack_bits(packed, width, 37, 500) == ids[37:537]).all()


def test_token_files_round_trip_in_id_order(spark, odd, empty, tmp_path):
    token_files.write_token_files(odd, f"{tmp_path}/a", default_tokenizer_file(), 2)
    rows = sorted(token_files.read_token_files(spark, f"{tmp_path}/a").collect(), key=lambda r: r["start"])
    ids = [-1 if r["doc_id"] is None else r["doc_id"] for r in rows]
    assert ids == sorted(ids) and len(ids) == odd.count()
    at = 0
    for r in rows:
        assert r["start"] == at
        at += r["n_tokens"]
        if r["doc_id"] is not None:
            expected = np.array(reference_ids(ODD_TEXTS[r["doc_id"]], 2), "<u4").tobytes()
            assert zlib.crc32(expected) == zlib.crc32(r["ids"])
    token_files.write_token_files(empty, f"{tmp_path}/b", default_tokenizer_file(), 2)
    assert token_files.read_token_files(spark, f"{tmp_path}/b").count() == 0


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_groups_equal_grouping_by_text(spark, odd, empty, keep, monkeypatch):
    monkeypatch.setattr(exact_dedup, "FAN_IN", 2)
    rows = [(i, f"text {i % 5}" if i % 3 else "hot", "a", "s", 1) for i in range(60)]
    docs = odd.unionByName(spark.createDataFrame([(100 + r[0], *r[1:]) for r in rows], SCHEMA)).repartition(9)
    groups = {}
    for r in docs.collect():
        groups.setdefault(r["text"] or "", []).append(r["doc_id"])
    pick = min if keep == "smallest" else max
    named = {t: pick((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    expected = Counter((i, named[t], len(ids)) for t, ids in groups.items() for i in ids)
    found = exact_dedup.exact_groups(docs, keep).collect()
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"]) for r in found) == expected
    assert exact_dedup.drop_exact_duplicates(docs, keep).count() == len(groups)
    assert exact_dedup.exact_groups(empty).count() == 0


def test_mix_meets_targets_and_repeats_itself(spark, odd, empty):
    rows = [(i, prose(i, 20 + i % 50), "abc"[min(i % 9, 2)], "s", 1) for i in range(300)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = mixing.mix_sources(docs).select("doc_id", "source", "mix.*").toPandas()
    for _, own in found.groupby("source"):
        assert abs(own["taken"].sum() - own["target"].iloc[0]) <= mixing.BLOCK_WORDS
        assert own["size"].sum() == own["source_size"].iloc[0]
    assert (found["taken"] <= 3 * found["size"]).all()
    again = mixing.mix_sources(docs.repartition(7)).select("doc_id", "mix.taken").toPandas()
    assert dict(zip(again.doc_id, again.taken)) == dict(zip(found.doc_id, found.taken))
    mixed = mixing.mixed_documents(docs).toPandas()
    words = mixed.groupby("doc_id").text.agg(lambda t: sum(len(WORD.findall(x)) for x in t))
    taken = found.set_index("doc_id").taken
    assert words.to_dict() == taken[taken > 0].to_dict()
    assert mixing.mix_sources(odd).count() == odd.count() and mixing.mix_sources(empty).count() == 0


def test_targets_hold_small_sources_at_three_times_their_size(spark):
    sizes = spark.createDataFrame([("a", 600), ("b", 10), ("c", 300), (None, 90)], "source string, source_size bigint")
    found = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    # By hand: b is held at 30; the other 970 go to a, c and NULL as 1 : 3 : 1.
    assert found == {"b": 30.0, "a": 194.0, "c": 582.0, None: 194.0}


@pytest.mark.parametrize("n", [4, 5])
def test_near_duplicates_equal_comparison_of_all_pairs(spark, odd, empty, n):
    rng = random.Random(0)
    base = prose(9, 120).split()
    texts = [" ".join(base)] * 5
    for _ in range(60):
        copy = list(base)
        for _ in range(rng.randint(0, 9)):
            copy[rng.randrange(len(copy))] = f"new{rng.randrange(10**6)}"
        texts.append(" ".join(copy))
    texts += [prose(50 + i, 60) for i in range(20)] + ["a b", "A b", "a  b c", None, " "]
    sets = []
    for t in texts:
        w = WORD.findall((t or "").lower())
        sets.append({tuple(w[k : k + n]) for k in range(max(1, len(w) - n + 1))} if w else set())
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= 80 * len(sets[i] | sets[j]):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    docs = spark.createDataFrame([(i, t, "a", "s", 1) for i, t in enumerate(texts)], SCHEMA)
    found = {r["doc_id"]: r for r in near_dedup.near_duplicate_groups(docs, shingle_words=n).collect()}
    assert [found[i]["component_id"] for i in range(len(texts))] == label
    assert [found[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert near_dedup.near_duplicate_groups(odd).count() == odd.count()
    assert near_dedup.near_duplicate_groups(empty).count() == 0


def test_repetition_counts_equal_counting_by_hand(odd, empty):
    for r in repetition.repetition_verdicts(odd.where("doc_id IS NOT NULL")).collect():
        text = ODD_TEXTS[r["doc_id"]] or ""
        words = WORD.findall(text)
        triples = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i, t in enumerate(zip(words, words[1:], words[2:])) if triples[t] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert tuple(r[c] for c in repetition.COUNTS) == expected
        assert r["base_failed"] == (len(words) < 50 or 2 * len(covered) > len(words))
    assert repetition.repetition_verdicts(empty).count() == 0


def test_language_network_learns_and_marks_texts_without_letters(odd, empty):
    rng = random.Random(1)
    kinds = {"x": "abcde", "y": "éèçàù"}
    texts, names = [], []
    for i in range(200):
        name = "xy"[i % 2]
        names.append(name)
        texts.append(" ".join("".join(rng.choices(kinds[name], k=5)) for _ in range(rng.randint(2, 150))))
    network = language.train_network(texts[:150], names[:150], steps=60)
    data, bounds = language._buffer([t.encode() for t in texts[150:]])
    starts, owner = language.text_windows(data, bounds)
    sums = np.zeros((50, 2))
    np.add.at(sums, owner, network.probabilities(language.read_windows(data, bounds, starts, owner)))
    assert np.mean([network.languages[k] == n for k, n in zip(sums.argmax(1), names[150:])]) > 0.95
    found = language.identify_languages(odd, network)
    assert found.count() == odd.count() and found.where("text IS NULL AND lang_pred != 'und'").count() == 0
    assert language.identify_languages(empty, network).count() == 0


def test_text_in_three_known_languages_is_kept(spark, monkeypatch):
    rng = random.Random(2)
    kinds = {"x": "abcde", "y": "éèçàù", "z": "абвгд"}

    def words(name, n):
        return " ".join("".join(rng.choices(kinds[name], k=5)) for _ in range(n))

    names = ["xyz"[i % 3] for i in range(210)]
    network = language.train_network([words(name, rng.randint(20, 150)) for name in names], names, steps=100)
    monkeypatch.setattr(language, "fit_language_model", lambda docs: network)
    # As many bytes of each: a letter of the last two takes two.
    mixed = "\n".join([words("x", 1100), words("y", 600), words("z", 600)])
    docs = spark.createDataFrame([(1, mixed, "a"), (2, "12 34", "a")], "doc_id bigint, text string, source string")
    assert language.identify_languages(docs, network).where("doc_id = 1").first()["score"] < corpus_pipeline.MIN_LANGUAGE_SCORE
    assert [r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()] == [1]


def test_quality_from_good_examples_and_unlabelled_text(spark, odd, empty):
    # Made-up junk: words with symbols stuck to them.
    good = [prose(i, 80) for i in range(300)]
    junk = [" ".join(w + "###" for w in prose(i, 80).split()) for i in range(300, 400)]
    rows = [(i, t, "a", "s", 1) for i, t in enumerate(good + junk)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(0, 400, 2)], "doc_id bigint, quality int")
    model = quality_model.fit_quality_model(docs, labels)
    found = quality_model.score_quality(docs, model).toPandas()
    held_out = found[found.doc_id % 2 == 1]
    assert ((held_out.score >= 0.5) == (held_out.doc_id < 300)).mean() > 0.95
    assert quality_model.score_quality(odd, model).where("score BETWEEN 0 AND 1").count() == odd.count()
    assert quality_model.score_quality(empty, quality_model.fit_quality_model(empty, labels.limit(0))).count() == 0


def test_toxicity_grades_rise_with_the_share_of_marking_words(odd, empty, spark):
    # Made-up insults stand in for real ones.
    def text(i: int, n: int) -> str:
        words = prose(i, 100).split()
        for k in range(n):
            words[k * 7] = ("grobnok", "fuzzlewit", "snarkbag")[(i + k) % 3]
        return " ".join(words)

    texts = [text(i, 0 if i % 2 else 1 + i % 12) for i in range(400)]
    toxic = np.array([i % 2 == 0 for i in range(400)])
    model = toxicity.train_toxicity(*toxicity.word_counts(pa.array(texts[:300])), toxic[:300])
    assert (np.diff(model.thresholds) > 0).all()
    docs = spark.createDataFrame([(i, t, "a", "s", 1) for i, t in enumerate(texts)], SCHEMA)
    found = toxicity.grade_toxicity(docs, model).toPandas().set_index("doc_id").sort_index()
    assert ((found.probability >= 0.5) == toxic)[300:].mean() > 0.97
    assert found.severity[300] < found.severity[310]
    assert toxicity.grade_toxicity(odd, model).count() == odd.count()
    assert toxicity.grade_toxicity(empty, toxicity.fit_toxicity_model(empty, docs.selectExpr("doc_id", "1 AS toxic").limit(0))).count() == 0


def test_words_that_clean_texts_share_weigh_less():
    # Made-up insults: some clean texts have "snarkbag" too, none has "grobnok".
    texts, toxic = [], []
    for i in range(600):
        words = prose(10_000 + i, 60).split()
        bad = i % 2 == 0
        if bad or i % 12 == 1:
            words[5] = words[15] = "grobnok" if bad and i % 4 == 0 else "snarkbag"
        texts.append(" ".join(words))
        toxic.append(bad)
    model = toxicity.train_toxicity(*toxicity.word_counts(pa.array(texts)), np.array(toxic))
    both = toxicity.word_counts(pa.array([" ".join([word, *prose(1, 30).split(), word]) for word in ("grobnok", "snarkbag")]))
    # The share of marking words is the same, the severity isn't.
    severity = model.exceeding(model.sums(*both, 2)).sum(axis=1)
    assert severity[0] > severity[1] + 0.5


def test_stages_keep_columns_named_like_internal_ones(spark):
    names = ["target", "quota", "shards", "shard_size", "source_size", "mix", "_id", "_digest", "_text_hash", "_row", "_lines", "own_0"]
    rows = [(i, prose(i // 2, 80), "ab"[i % 2], *range(i, i + len(names)), 0) for i in range(40)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *names, "n_chars"])
    for stage in (corpus_pipeline.drop_exact_duplicates, corpus_pipeline.drop_near_duplicates, corpus_pipeline.mix_sources):
        found = stage(spark, docs, "")
        assert found.columns == docs.columns
        kept = found.collect()
        assert kept and all(tuple(r)[2:-1] == rows[r["doc_id"]][2:-1] for r in kept)
        if stage is not corpus_pipeline.mix_sources:
            assert sorted(r["doc_id"] for r in kept) == list(range(0, 40, 2))
    assert corpus_pipeline.pack_sequences(spark, docs, "").select("doc_id").distinct().count() == 40
