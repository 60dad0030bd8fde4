"""Token counts, token alignment and periodic runs against plain versions of their rules.

All texts are made up for the tests.
"""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from simsight.llm import periodic_runs, token_alignment, token_counts

TOKENIZERS = os.environ["TOKENIZER_DIR"]
PIECES = f"{TOKENIZERS}/piece_bpe_32k.model"
BYTES = f"{TOKENIZERS}/byte_bpe_50k.json"

ODD_TEXTS = [
    None, "", " ", "\n", "a", " a", "a ", "a  b", "a \n b\t c", "<s> </s> <|endoftext|> <unk>", "▁ a▁b", "é ñ ß İ", "日本語 の 文章",
    "x" * 9_000, "one two. " * 3_000, "  " * 3_000, "🙂 👩‍👩‍👧 ok", "a\u0000b c", " a 　b  c", "don't can't I'll", "﻿ab cd",
]


def frame(spark, texts, first_id=0):
    """Documents with further columns whose names the operators use themselves."""
    rows = [(first_id + i, text, 1, b"x", 7) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, block int, digest binary, n_tokens int")


def random_texts(number, seed):
    rng = random.Random(seed)
    letters = "aabcdeé.,'’ \n\t 1ß日🙂"
    return ["".join(rng.choices(letters, k=rng.randint(0, 60))) for _ in range(number)]


def test_token_counts_equal_whole_texts(spark):
    texts = ODD_TEXTS + random_texts(500, 1)
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    got = token_counts.count_tokens(frame(spark, texts), PIECES).collect()
    want = [(i, len((t or "").encode()), len(model.encode(t or ""))) for i, t in enumerate(texts)]
    assert sorted(map(tuple, got)) == want
    assert len(token_counts.parts_of("one two. " * 3_000)) > 5


def test_token_counts_of_registered_query(spark, sf0001):
    got = token_counts.counted_documents(spark, sf0001)
    assert got.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    assert got.where("over_limit <> (n_tokens > 4096)").isEmpty()
    assert got.count() == spark.read.parquet(f"{sf0001}/documents.parquet").count()


def plainly_aligned(texts):
    """The measures of `align`, token by token."""
    first, second = Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    first.encode_special_tokens = True
    letters = token_alignment.byte_letters()
    of_texts = []
    for text in texts:
        a, b = first.encode(" " + (text or ""), add_special_tokens=False).ids, second.encode(text or "")
        bytes_a = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
            of_texts.append((0, 0, []))
            continue
        owners = defaultdict(lambda: ([], []))
        ends = [{sum(map(len, parts[: i + 1])) for i in range(len(parts))} for parts in (bytes_a, bytes_b)]
        cuts = sorted(ends[0] & ends[1])
        for side, ids, parts in ((0, a, bytes_a), (1, b, bytes_b)):
            end = 0
            for token, part in zip(ids, parts):
                end += len(part)
                owners[min(c for c in cuts if c >= end)][side].append(token)
        of_texts.append((len(a), len(b), [owners[c] for c in cuts]))
    links = [[(x, y) for xs, ys in groups for x in xs for y in ys] for _, _, groups in of_texts]
    count = Counter(pair for of_text in links for pair in set(of_text))
    highest = defaultdict(int)
    for (x, _), n in count.items():
        highest[x] = max(highest[x], n)
    for i, ((n_a, n_b, groups), of_text) in enumerate(zip(of_texts, links)):
        written = ";".join(",".join(map(str, xs)) + "|" + ",".join(map(str, ys)) for xs, ys in groups)
        best = sum(count[p] == highest[p[0]] for p in of_text)
        digest = hashlib.sha256(written.encode()).hexdigest() if written else ""
        yield i, n_a, n_b, len(groups), len(of_text), best, sum(count[p] for p in of_text), digest


def test_alignment_equals_plain_version(spark):
    texts = [t for t in ODD_TEXTS if not t or len(t) < 5_000] + random_texts(200, 2)
    texts += texts[:60] + ["the same words again"] * 50
    got = token_alignment.align(frame(spark, texts), BYTES, PIECES).collect()
    assert sorted(map(tuple, got)) == list(plainly_aligned(texts))


def test_alignment_when_little_is_remembered(spark, monkeypatch):
    aligner = token_alignment.Aligner(BYTES, PIECES)
    texts = [t for t in random_texts(200, 3) if t]
    at_once = [aligner.row(u) for u in aligner.units(texts)]
    monkeypatch.setattr(token_alignment, "REMEMBERED_UNITS", 10)
    assert at_once == [aligner.row(u) for t in texts for u in aligner.units([t])]


def plain_runs(words, least):
    """Runs by comparing all words at every distance."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        same = [words[i] == words[i + q] for i in range(len(words) - q)] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            elif not equal and start is not None:
                length = i + q - start
                if length >= max(least, 2 * q):
                    found.setdefault((start, length), q)
                start = None
    return sorted((s, n, q) for (s, n), q in found.items())


def repetitive_words(rng):
    size = rng.randint(0, 90)
    words = rng.choices("abcdefgh"[: rng.choice([1, 2, 2, 3, 5])], k=size)
    for _ in range(rng.randint(0, 3) if size > 4 else 0):
        start = rng.randrange(size)
        period = rng.randint(1, max(1, (size - start) // 2))
        for i in range(start + period, min(size, start + period * rng.randint(2, 9))):
            words[i] = words[i - period]
    return words


@pytest.mark.parametrize("least", [4, 12, 20])
def test_runs_equal_plain_version(spark, least):
    rng = random.Random(least)
    texts = [repetitive_words(rng) for _ in range(1_500)]
    got = periodic_runs.find_runs(frame(spark, [" ".join(t) for t in texts]), least).collect()
    for row in got:
        words, runs = texts[row.doc_id], [tuple(r) for r in row.runs]
        assert runs == plain_runs(words, least)
        again = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in again)
        assert row.n_words == len(words)


def test_run_summary(spark):
    texts = [None, " \n ", "x " * 50, "a b " * 6 + "c d e " * 4, "no run here"]
    rows = periodic_runs.run_summary(periodic_runs.find_runs(frame(spark, texts + ["a b " * 500_000]))).sort("doc_id").collect()
    assert [(r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in rows] == [
        (0, None, None, None, None), (0, None, None, None, None), (1, 0, 50, 1, 50_000), (2, 0, 12, 2, 6_000), (0, None, None, None, None),
        (1, 0, 1_000_000, 2, 500_000_000),
    ]
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert rows[3].runs_sha256 == digest("0,12,2\n12,12,3\n") and rows[3].collapsed_sha256 == digest("a b c d e")
    assert rows[0].runs_sha256 == rows[0].collapsed_sha256 == digest("")


def test_empty_tables(spark):
    none = frame(spark, ["x"]).limit(0)
    assert token_counts.count_tokens(none, PIECES).isEmpty()
    assert token_alignment.align(none, BYTES, PIECES).isEmpty()
    assert periodic_runs.run_summary(periodic_runs.find_runs(none)).isEmpty()
