"""Token alignment, token files and vector codes against their plain definitions, on small tables with odd rows."""

import hashlib
import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from giftlens.llm import alignment, codebooks, range_coder, token_files, vocabularies
from giftlens.session import with_short_batches

# Made up for the test: blanks of all kinds, special tokens as text, other scripts, control characters and long texts.
TEXTS = [None, "", " ", "a", "A a", "  two  spaces ", "tabs\tand\nlines \n\n x", "it's <|endoftext|> </s> <0x41>", "漢字 かな 🙂🙂",
         "naïve ﬁne ² ½", "under▁score", "x\x00y \x85 z　w\xa0v", "same", "same", "ha" * 3000, "trailing ", " leading",
         "᠎ a᠎ b"]


def _rows():
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdefgh éß.,'") for _ in range(rng.randint(1, 9)))
    texts = [*TEXTS, *(" ".join(word() for _ in range(rng.randint(1, 80))) for _ in range(30)), " ".join(word() for _ in range(9000))]
    return [(None if i == 5 else 3 if i == 9 else 7 * i % 101, t, "clash", 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), "doc_id long, text string, a_ids string, start int").repartition(3).cache()


@pytest.fixture(scope="module")
def tokenizers():
    """The saved files, and both sides' libraries on whole texts."""
    with open(token_files.tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as f:
        saved = f.read()
    with open(token_files.tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    a, b = Tokenizer.from_str(saved), sentencepiece.SentencePieceProcessor(model_proto=model)
    a.encode_special_tokens = True
    return saved, model, lambda t: a.encode(t, add_special_tokens=False).ids, b


def _groups(text, side_a, b):
    """Groups of one text as (A ids, B ids), by walking over the ends of its tokens."""
    a_bytes, b_bytes = vocabularies.byte_level(side_a[0]).token_bytes, lambda i: (
        bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
    a_ids, b_ids = (side_a[1](" " + text), b.encode(text)) if text else ([], [])
    spans = [[a_bytes[i] for i in a_ids], [b_bytes(i) for i in b_ids]]
    if not text or any(b"".join(s) != (" " + text).encode() for s in spans):
        return []
    groups, i, j = [], 0, 0
    while i < len(a_ids):
        start, ends = (i, j), [len(spans[0][i]), len(spans[1][j])]
        i, j = i + 1, j + 1
        while ends[0] != ends[1]:
            if ends[0] < ends[1]:
                ends[0], i = ends[0] + len(spans[0][i]), i + 1
            else:
                ends[1], j = ends[1] + len(spans[1][j]), j + 1
        groups.append((a_ids[start[0]:i], b_ids[start[1]:j]))
    return groups


def test_alignment_equals_a_walk_over_both_token_lists(docs, tokenizers):
    saved, model, encode, b = tokenizers
    aligned = alignment.align(docs, saved, model).cache()
    got = alignment.describe(aligned, alignment.pair_counts(aligned)).collect()
    expected = [(doc, _groups(text, (saved, encode), b)) for doc, text, *_ in _rows()]
    pairs = Counter((x[-1], y[-1]) for _, groups in expected for x, y in groups)
    most = {}
    for (_, y), n in pairs.items():
        most[y] = max(n, most.get(y, 0))
    rows = []
    for doc, groups in expected:
        counts = [(pairs[x[-1], y[-1]], most[y[-1]]) for x, y in groups]
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        rows.append((doc, sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), len(groups),
                     sum(n == m for n, m in counts), sum(n for n, _ in counts), text))
    assert sorted(map(tuple, got), key=str) == sorted(rows, key=str)
    assert sum(bool(g) for _, g in expected) > 40


def test_alignment_of_an_empty_table(docs, tokenizers):
    aligned = alignment.align(docs.limit(0), *tokenizers[:2])
    assert alignment.describe(aligned, alignment.pair_counts(aligned)).collect() == []


def test_long_lists_reach_python_in_short_batches(spark):
    """Every batch is counted in the session that the alignment uses; the caller's session keeps its settings."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    own = with_short_batches(spark, rows=40)
    count = lambda batches: (pa.RecordBatch.from_pydict({"n": [len(b)]}) for b in batches)
    sizes = [r["n"] for r in own.range(0, 1000, 1, 2).mapInArrow(count, "n long").collect()]
    assert sum(sizes) == 1000 and max(sizes) == 40
    assert spark.conf.get(setting) == before
    assert own.conf.get("spark.sql.shuffle.partitions") == spark.conf.get("spark.sql.shuffle.partitions")


def test_words_are_forgotten_without_changing_tokens(tokenizers):
    texts = [t for t in TEXTS if t] * 2
    got = vocabularies.byte_level(tokenizers[0], known_words=5)
    for part in (texts[:9], texts[9:]):
        assert [np.frombuffer(x, "<u4").tolist() for x in got.encode(part)] == [tokenizers[2](t) for t in part]


def test_new_words_reach_the_tokenizer_many_at_once(tokenizers):
    vocabulary = vocabularies.byte_level(tokenizers[0], known_words=7)
    texts, given, encode = [t or "" for _, t, *_ in _rows()], [], vocabulary._encode_batch
    vocabulary._encode_batch = lambda batch: given.extend(batch) or encode(batch)
    ids = vocabulary.encode(texts)
    assert ids == [np.array(e, "<u4").tobytes() for e in encode(texts)]
    assert len(given) < len({w for t in texts for w in vocabularies.words(t)}) / 20


@pytest.mark.parametrize("n, largest", [(0, 1), (1, 5), (2, 9), (1024, 3), (1025, 40_000), (30_000, 1), (50_000, 300)])
def test_range_coder_gives_ids_back(n, largest):
    ids = np.random.default_rng(n).integers(0, largest, n).astype("<u4")
    assert (range_coder.decode(range_coder.encode(ids)) == ids).all()


def test_range_coder_is_small_and_notices_damage():
    ids = np.tile(np.arange(100, dtype="<u4"), 200)
    coded = range_coder.encode(ids)
    assert len(coded) < len(ids)
    with pytest.raises(ValueError, match="block 19"):
        range_coder.decode(coded[:-100] + bytes(100))


def test_token_files_keep_order_and_tokens(spark, docs, tokenizers, tmp_path, monkeypatch):
    path = str(tmp_path / "tokens")
    token_files.write_tokens(docs, tokenizers[0], path)
    got = token_files.read_tokens(spark, path).orderBy("start").collect()
    rows = _rows()
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    start, left = 0, Counter((doc, np.array([*tokenizers[2](text or ""), 0], "<u4").tobytes()) for doc, text, *_ in rows)
    for r in got:
        assert (r.start, r.n_tokens) == (start, len(r.ids) // 4)
        start += r.n_tokens
        left[r.doc_id, bytes(r.ids)] -= 1
    assert not any(left.values())


def test_token_files_of_an_empty_table(spark, docs, tokenizers, tmp_path):
    token_files.write_tokens(docs.limit(0), tokenizers[0], str(tmp_path / "none"))
    assert token_files.read_tokens(spark, str(tmp_path / "none")).collect() == []


def _lloyd(rows, parts=8, entries=16, rounds=6):
    """Codes and codebooks by comparing every part with every entry in each round."""
    cut = {i: [[math.floor(4096 * x) for x in v[p * len(v) // parts:(p + 1) * len(v) // parts]] for p in range(parts)] for i, v in rows}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]
    far = lambda x, y: sum((a - b) ** 2 for a, b in zip(x, y))
    assign = lambda: {i: [min((far(v[p], e), k) for k, e in enumerate(books[p])) for p in range(parts)] for i, v in cut.items()}
    for _ in range(rounds):
        near = assign()
        for p in range(parts):
            for k in range(len(books[p])):
                mine = [cut[i][p] for i in cut if near[i][p][1] == k]
                if mine:
                    books[p][k] = [sum(x) // len(mine) for x in zip(*mine)]
    return assign(), books


def test_codes_equal_plain_lloyd(spark):
    rng = random.Random(3)
    good = [(i * 5 % 211, [float(np.float32(rng.gauss(i % 4, 0.4))) for _ in range(16)]) for i in range(200)]
    good += [(300 + i, list(good[i][1])) for i in range(20)]  # repeated vectors
    bad = [(1000, None), (1001, []), (1002, [1.0] * 15 + [None]), (1003, [float("nan")] * 16), (1004, [math.inf] * 16)]
    label = lambda i: None if i % 5 == 0 else i % 3
    df = spark.createDataFrame([(i, v, label(i), "clash") for i, v in good + bad],
                               "vec_id long, embedding array<float>, label int, entry string").repartition(4)
    codes, books = codebooks.compress(df)
    near, expected_books = _lloyd(good)
    assert books.tolist() == expected_books
    assert codebooks.fingerprint(books) == hashlib.sha256(
        ",".join(str(x) for part in expected_books for entry in part for x in entry).encode()).hexdigest()
    by_label = Counter()
    for i, parts in near.items():
        by_label[label(i)] += sum(d for d, _ in parts)
    got = codebooks.with_label_sums(codes).collect()
    assert len(got) == len(good)
    for r in got:
        assert list(zip(r.distance, r.entry)) == near[r.vec_id]
        assert (r.error, r.label_error) == (sum(r.distance), by_label[r.label])


def test_codes_of_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>, label int"
    codes, books = codebooks.compress(spark.createDataFrame([], schema))
    assert codebooks.with_label_sums(codes).collect() == [] and books.size == 0
    few = spark.createDataFrame([(None, [1e30] * 8, 1), (4, [0.5] * 8, 1), (4, [0.5] * 8, None)], schema)
    codes, books = codebooks.compress(few)
    assert sorted(sum(r.distance) for r in codes.collect()) == [0, 0, 0] and books.shape == (8, 3, 1)


def test_queries_hash_what_the_operators_return(spark, docs, tokenizers, tmp_path):
    from giftlens.llm import queries

    docs.write.parquet(str(tmp_path / "documents.parquet"))
    files = queries.token_file_documents(spark, str(tmp_path)).collect()
    assert Counter((r.doc_id, r.ids_crc32) for r in files) == Counter(
        (doc, zlib.crc32(np.array([*tokenizers[2](text or ""), 0], "<u4").tobytes())) for doc, text, *_ in _rows())
    aligned = {r.doc_id: r for r in queries.token_alignment(spark, str(tmp_path)).collect()}
    text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in _groups("A a", (tokenizers[0], tokenizers[2]), tokenizers[3]))
    assert aligned[28].groups_sha256 == hashlib.sha256(text.encode()).hexdigest() and aligned[0].groups_sha256 == ""
