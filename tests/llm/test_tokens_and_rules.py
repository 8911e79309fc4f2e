import re
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from hostlens.llm import lengths, packing, quality
from hostlens.llm.encoding import tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def encoded(texts):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_pieces_and_sequences(docs, texts):
    rows = packing.pack_documents(docs, tokenizer_file()).collect()
    pieces = {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows}
    expected = {}
    for i, ids in enumerate(encoded(texts)):
        ids = np.array([*ids, 0], "<u4")
        expected |= {(i, s // 2048): (s, len(ids[s:s + 2048]), zlib.crc32(ids[s:s + 2048].tobytes())) for s in range(0, len(ids), 2048)}
    assert pieces == expected
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048


def test_fullest_sequence_closes_first():
    sequences = packing.OpenSequences(limit=10, most=2)
    assert [sequences.place(n) for n in (9, 6, 7, 3, 4)] == [(0, 0), (1, 0), (2, 0), (2, 7), (1, 6)]


def test_histogram_answers_every_limit(docs, texts):
    sizes = [len(ids) for ids in encoded(texts)]
    histogram = lengths.length_histogram(lengths.token_lengths(docs, tokenizer_file()))
    rows = {r.length: r for r in histogram.collect()}
    assert {n: r.documents for n, r in rows.items()} == Counter(sizes)
    for n, r in rows.items():
        kept = sum(min(s, n) for s in sizes)
        assert (r.at_least, r.total_tokens) == (sum(s >= n for s in sizes), sum(s for s in sizes if s >= n))
        assert (r.kept_tokens, r.lost_tokens) == (kept, sum(sizes) - kept)
    for r in lengths.context_report(histogram, [1, 77, 10 ** 6]).collect():
        assert (r.kept_tokens, r.cut_documents) == (sum(min(s, r.context) for s in sizes), sum(s > r.context for s in sizes))


def test_quality_counts(docs, texts):
    for r in quality.judge_quality(docs).collect():
        text = texts[r.doc_id] or ""
        words = WORD.findall(text)
        seen = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        again = {k for i in range(len(words) - 4) if seen[tuple(words[i:i + 5])] > 1 for k in range(i, i + 5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(again))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert r.base_failed == (len(words) < 10 or 100 * len(again) > 20 * len(words))


def test_rules_decide(spark):
    clean = "the cat of the house and a dog in it sat by water with old friends"
    rows = [(0, clean), (1, " ".join(w + "%%%" for w in clean.split())), (2, "same line here\n" * 2 + clean)]
    kept = {r.doc_id: r.kept for r in quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert kept == {0: True, 1: False, 2: True}


def test_empty_tables(no_docs):
    assert packing.pack_documents(no_docs, tokenizer_file()).count() == 0
    assert lengths.length_histogram(lengths.token_lengths(no_docs, tokenizer_file())).count() == 0
    assert quality.judge_quality(no_docs).count() == 0
