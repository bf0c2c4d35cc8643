"""Token counts and piece ids against the tokenizer libraries. Texts are made up."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor, SentencePieceTrainer

from reelstat.llm import sentence_pieces, token_counts

WORDS = ["the", "don't", "über", "naïve", "<|endoftext|>", "x1y22", "   ", "\n\n", "\t", "…", "日本語テキスト", "😀", "!!!", "a.b.c", "\x1c", "\xa0", "we're", "''ll", "supercalifragilistic"]


def texts(seed, n):
    rng = random.Random(seed)
    return ["".join(rng.choice(WORDS) + rng.choice([" ", "", "  ", "\n"]) for _ in range(rng.randrange(n))) for _ in range(150)]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_equal_the_library(folder, name):
    counter = token_counts.TokenCounter(os.path.join(folder, name), chunk=150, overlap=70)
    for text in [*texts(1, 30), *texts(2, 200), "a" * 3000, " " * 3000, "ab " * 1000, "\n " * 900]:
        assert counter.count(text) == len(counter.tokenizer.encode(text, add_special_tokens=False)), repr(text[:80])


def test_counts_of_odd_rows(spark, folder):
    rows = [(1, "a b"), (1, "a b"), (None, None), (2, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = token_counts.count_tokens(docs, os.path.join(folder, "byte_bpe_50k.json"), limit=1)
    assert sorted((r.n_bytes, r.n_tokens, r.over_limit) for r in found.collect()) == [(0, 0, False), (0, 0, False), (3, 2, True), (3, 2, True)]
    assert token_counts.count_tokens(docs.limit(0), os.path.join(folder, "byte_bpe_50k.json")).count() == 0


def best_score(encoder, text):
    """The best segmentation's score by a search over the whole text."""
    best = [0.0] + [float("-inf")] * len(text)
    for end in range(1, len(text) + 1):
        for start in range(max(0, end - encoder.longest), end):
            piece = encoder.prefixes.get(text[start:end], -1)
            if piece >= 0:
                best[end] = max(best[end], best[start] + encoder.scores[piece])
            elif end - start == 1:
                best[end] = max(best[end], best[start] + encoder.unknown)
    return best[-1]


def test_piece_ids_equal_the_library_and_decode(folder):
    path = os.path.join(folder, "piece_bpe_32k.model")
    encoder, library = sentence_pieces.StreamingEncoder(path), SentencePieceProcessor(model_file=path)
    sentences = ["The government said so.", "def f(x):\n        return  x", "internationalization" * 30, "日本語テキスト" * 50]
    for text in [*texts(3, 60), *sentences, "x" * 1000, "thethethe" * 100, " " * 333, "", " ", " a "]:
        ids = encoder.encode(text)
        assert ids.tolist() == library.encode(text)
        assert encoder.decode(ids) == text
        assert library.decode(ids.tolist()) == text
        for window in (4, 64):
            assert [*encoder.stream(encoder.model.normalize(text), window)] == ids.tolist()


def test_streamed_search_is_optimal_for_log_probabilities(tmp_path):
    words = ["international", "nation", "thequick", "brown", "foxjumps", "abba", "the", "quick", "ration"]
    rng = random.Random(5)
    lines = [" ".join(rng.choices(words, k=8)) for _ in range(300)]
    SentencePieceTrainer.train(sentence_iterator=iter(lines), model_prefix=str(tmp_path / "m"), model_type="unigram", vocab_size=60, hard_vocab_limit=False, minloglevel=2)
    encoder = sentence_pieces.StreamingEncoder(str(tmp_path / "m.model"))
    for text in ["internationalration" * 30, "thequickbrownfoxjumps" * 20, "ab" * 200]:
        for window in (4, 64):
            ids = [*encoder.stream(text, window)]
            assert sum(encoder.scores[i] for i in ids) == pytest.approx(best_score(encoder, text))


def test_encoding_odd_rows(spark, folder):
    path = os.path.join(folder, "piece_bpe_32k.model")
    docs = spark.createDataFrame([(1, "a b"), (None, None), (2, "")], "doc_id long, text string")
    rows = sentence_pieces.decode(sentence_pieces.encode(docs, path), path).collect()
    assert [(r.text, r.decoded) for r in rows] == [("a b", "a b"), (None, None), ("", "")]
