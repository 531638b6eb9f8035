"""Secret finding, filter audit and token alignment against brute force, on rows made up here."""

import hashlib
import itertools
import os
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from courtside.llm import alignment, filter_audit, queries, secrets
from courtside.llm.tokens import default_piece_model, default_tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# The last columns have names that operators use for their own results.
SCHEMA = "doc_id bigint, text string, source string, groups string, failed int, secrets string"


def frame(spark, texts, sources=(None, "", "b")):
    rows = [(i, t, sources[i % len(sources)], "x", 1, "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnopéß", k=rng.randint(1, 9))) + rng.choice(["", "", ",", ".\n"]) for _ in range(n))


ODD = [
    None, "", " ", "a", "a  b   c ", " x", "\n\n a\n  b", "é ü 漢字 🎾", "<|endoftext|> <s> </s>", "▁a b", "a\x00b \x1c c", "　a 　 b",
    "don't (stop).  It's\t\there ", "x" * 5000, "ab " * 3000, prose(1, 4000), prose(2, 200), prose(2, 200),
]


# Secrets


def spans_by_hand(text: str) -> list[tuple[str, int, int]]:
    """The three patterns, read character by character."""
    found = []
    for kind, start_sign, inside, size in (("access", "AKIA", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", 18), ("hex", "", "0123456789abcdef", 16)):
        at = 0
        while at < len(text):
            end = at + len(start_sign)
            while text.startswith(start_sign, at) and end < len(text) and text[end] in inside:
                end += 1
            if text.startswith(start_sign, at) and end > at + len(start_sign):
                found += [(kind, at, end)] if end - at >= size else []
                at = end
            else:
                at += 1
    lower, at = "".join(c.lower() if c.isascii() else c for c in text), 0
    while at < len(text):
        for name in ("password", "passwd", "secret", "token", "api_key", "apikey"):
            end = at + len(name)
            if not lower.startswith(name, at):
                continue
            end += text[end : end + 1] in ("'", '"')
            end += len(text[end:]) - len(text[end:].lstrip(" "))
            if text[end : end + 1] not in (":", "="):
                continue
            end += 1
            end += len(text[end:]) - len(text[end:].lstrip(" "))
            end += text[end : end + 1] in ("'", '"')
            first = end
            while end < len(text) and text[end].isascii() and (text[end].isalnum() or text[end] in "+/_.=-"):
                end += 1
            if end > first:
                found += [("assign", at, end)] if end - first >= 12 else []
                at = end - 1
                break
        at += 1
    order = ["assign", "access", "hex"]
    return sorted(found, key=lambda s: (s[1], order.index(s[0])))


def test_patterns_equal_reading_by_hand():
    # Made-up credentials.
    rng = random.Random(3)
    parts = ["password", "Token", "SECRET", "api_key", "apiKey", "ſecret", '"', "'", " ", "  ", ":", "=", "==", "AKIA", "AKIAAKIA", "0123456789abcdef", "Zz9_", "abc", "é", "\n", "XYZW0987"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 25)))
        found = [(s.kind, s.start, s.end) for s in secrets.find_spans(text) if s.kind != secrets.NAMED]
        assert found == spans_by_hand(text), text


def named(text: str) -> list[str]:
    return [text[s.start : s.end] for s in secrets.find_spans(text) if s.kind == secrets.NAMED]


@pytest.mark.parametrize(("text", "expected"), [
    # Made-up credentials in made-up code.
    ('db = connect(pwd="Hunter-22-x")', ["Hunter-22-x"]),
    ('_K = "q7Lw-92nXe"\nsettings = {"db": {"pwd": _K}}', ["q7Lw-92nXe"]),
    ('a = "q7Lw-92nXe"\nb = a\nb2 = b\nPASSPHRASE = b2', ["q7Lw-92nXe"]),
    ('a = "q7Lw-92nXe"\na = "second one"\npwd = a', []),
    ('pwd = "q7Lw" + "-92nXe"', ["q7Lw", "-92nXe"]),
    ("DB_PASS=Tr0ub4dor&3\nexport KEY=1", ["Tr0ub4dor&3"]),
    ("PART=Tr0ub4dor&3\nDB_PASS=${PART}", ["Tr0ub4dor&3"]),
    ('passphrase: str = "q7Lw-92nXe"', ["q7Lw-92nXe"]),
    ('os.environ["DB_PWD"] = "q7Lw-92nXe"', ["q7Lw-92nXe"]),
    ('privateKey := "q7Lw-92nXe"', ["q7Lw-92nXe"]),
    ('title = "q7Lw-92nXe"', []),
    ('pwd_file = "/etc/Db-1.conf"', []),
    ('pwd = "changeme-123"', []),
    ('if pwd == "q7Lw-92nXe": pass', []),
    ("The pass: they went over it. Compass = needle", []),
])
def test_literals_are_found_by_what_they_are_assigned_to(text, expected):
    assert named(text) == expected


def test_long_lines_take_linear_time():
    text = "a" * 10**6 + "secret" + " " * 10**6 + "a.b-" * 10**5 + "'" * 10**5 + ' k="' * 10**5 + "x = x\n" * 10**4
    assert isinstance(secrets.find_spans(text), list)


def test_every_row_gets_its_secrets(spark):
    docs = frame(spark, [*ODD, 'password = "abcdefabcdef0123456789"'])
    found = {r["doc_id"]: r["secrets"] for r in secrets.find_secrets(docs).collect()}
    assert len(found) == len(ODD) + 1 and not found[0]
    assert [s["kind"] for s in found[len(ODD)]] == ["assign", "hex"]
    assert secrets.find_secrets(docs.limit(0)).count() == 0


# Filters


def failures(texts) -> list[set[str]]:
    out = []
    for i, text in enumerate(t or "" for t in texts):
        words = WORD.findall(text)
        out.append({name for name, failed in {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": text in [t or "" for t in texts[:i]],
        }.items() if failed})
    return out


def test_audit_equals_filtering_in_every_order(spark):
    rng = random.Random(4)
    texts = list(ODD)
    for i in range(60):
        text = prose(i, rng.choice([20, 80]))
        text = text.upper() if i % 5 == 0 else text + "#" * (i % 3 == 0)
        texts += [text if i % 4 else " ".join(["same words"] * 40)] * rng.randint(1, 3)
    docs = frame(spark, texts)
    labels = [(i, [None, 0, 1][i % 3], [1, None, 0, 0][i % 4]) for i in range(0, len(texts), 2)]
    table = spark.createDataFrame(labels + labels[:3], "doc_id bigint, quality int, toxic int")
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    failed = failures(texts)
    expected = {}
    for part, own in (("", [i for i in range(len(texts)) if i % 3 < 2]), ("b", [i for i in range(len(texts)) if i % 3 == 2])):
        total = Counter()
        for order in itertools.permutations("ABCDE"):
            left = set(own)
            for step, name in enumerate(order, 1):
                removed = {i for i in left if name in failed[i]}
                redundant = sum(name in failed[i] for i in own) - len(removed)
                left -= removed
                total[name] += len(removed)
                unique = sum(failed[i] == {name} for i in own)
                expected[part, "".join(order), step] = (len(left), len(removed), redundant, unique, len(removed & good), len(removed & toxic))
        expected |= {k: (*v, total[k[1][k[2] - 1]]) for k, v in expected.items() if k[0] == part}
    found = filter_audit.audit_filters(docs.repartition(7), table).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == expected and len(found) == 2 * 600
    assert filter_audit.audit_filters(docs.limit(0), table).count() == 0


def test_words_that_share_a_hash_stay_apart(monkeypatch):
    import numpy as np
    import pyarrow as pa

    monkeypatch.setattr(filter_audit.TextBatch, "word_hashes", lambda self: np.zeros(len(self.starts), np.uint64))
    texts = ["a b a c", "a b", "x" * 3000 + " " + "x" * 2999 + "y " + "x" * 3000]
    assert filter_audit.measure(pa.array(texts))["distinct"].tolist() == [3, 2, 2]


# Token alignment


def alignment_by_hand(texts):
    """Groups and linked id pairs of each text, from whole-text encoding and comparing all spans."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(default_tokenizer_file()), SentencePieceProcessor(model_file=default_piece_model())
    a.encode_special_tokens = True
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = iter(range(256, 512))
    alphabet = {chr(k if k in visible else next(rest)): k for k in range(256)}
    out = []
    for text in texts:
        ids_a = a.encode(f" {text}", add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        bytes_a = [bytes(alphabet[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode() for p in map(b.id_to_piece, ids_b)]
        if not text or not b"".join(bytes_a) == f" {text}".encode() == b"".join(bytes_b):
            out.append(([], [], [], []))
            continue
        ends_a, ends_b = (list(itertools.accumulate(map(len, x))) for x in (bytes_a, bytes_b))
        groups, i, j = [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            k, m = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups.append((ids_a[i:k], ids_b[j:m]))
            i, j = k, m
        links, first = [], 0
        for x, (end, size) in enumerate(zip(ends_a, map(len, bytes_a))):
            while ends_b[first] <= end - size:
                first += 1
            y = first
            while y < len(ends_b) and ends_b[y] - len(bytes_b[y]) < end:
                links.append((ids_a[x], ids_b[y]))
                y += 1
        out.append((ids_a, ids_b, groups, links))
    return out


@pytest.mark.parametrize("common_pairs", [20, 100_000])
def test_alignment_equals_comparing_all_tokens(spark, monkeypatch, common_pairs):
    monkeypatch.setattr(alignment, "CHUNK_BYTES", 9000)
    monkeypatch.setattr(alignment, "COMMON_PAIRS", common_pairs)
    rng = random.Random(6)
    signs = ["a", "The", " ", "  ", "\n", "\t", "é", "漢", "🎾", ".", "'s", "123", " ", " ", "tennis", "▁", "<s>", "\r\n", "\x1f"]
    texts = [*ODD, *("".join(rng.choices(signs, k=rng.randint(1, 30))) for _ in range(300))]
    by_hand = alignment_by_hand(texts)
    counts = Counter(link for *_, links in by_hand for link in links)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    docs = frame(spark, texts).repartition(5)
    found = {r["doc_id"]: r for r in alignment.align_tokens(docs, default_tokenizer_file(), default_piece_model()).collect()}
    for i, (a, b, groups, links) in enumerate(by_hand):
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        best = sum(counts[link] == highest[link[1]] for link in links)
        expected = (i, len(a), len(b), len(groups), len(links), best, sum(counts[link] for link in links), text)
        assert tuple(found[i]) == expected, texts[i]
    assert alignment.align_tokens(docs.limit(0), default_tokenizer_file(), default_piece_model()).count() == 0


def test_chunk_files_keep_no_smallest_and_largest_values(spark, monkeypatch, tmp_path):
    # A writer holds those of all row groups in memory until the file is closed: every chunk of a partition.
    monkeypatch.setattr(alignment, "run_folder", lambda _, label: f"{tmp_path}/{label}")
    alignment.align_tokens(frame(spark, ["one text", "another text"]), default_tokenizer_file(), default_piece_model())
    files = [pq.ParquetFile(f).metadata for f in tmp_path.glob("token-alignment/chunks/*.parquet")]
    groups = [file.row_group(k) for file in files for k in range(file.num_row_groups)]
    assert groups and not any(group.column(i).is_stats_set for group in groups for i in range(group.num_columns))


def test_queries_cover_every_document(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}
    found = queries.secret_spans(spark, folder).collect()
    assert {r["doc_id"] for r in found} == set(texts)
    for r in found:
        spans = spans_by_hand(texts[r["doc_id"]] or "")
        assert [r["n_assign"], r["n_access"], r["n_hex"]] == [sum(s[0] == k for s in spans) for k in ("assign", "access", "hex")]
        assert r["base_sha256"] == hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()
    aligned = queries.tokenizer_alignment(spark, folder).collect()
    assert {r["doc_id"] for r in aligned} == set(texts) and all(r["n_links"] == r["n_a"] + r["n_b"] - r["n_groups"] for r in aligned)
    assert queries.filter_interactions(spark, folder).where("step = 5").groupBy("part").count().where("count != 120").count() == 0
