"""Token alignment, hard negatives and toxicity against plain versions and held-out labels."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stowkpi.llm import alignment, hard_negatives, quality, queries, toxicity

SCHEMA = "doc_id long, text string, id long, label string, block string, groups string"

#: Texts made up for the tests: null, empty, white space of many kinds, signs that one tokenizer rewrites, a long one.
TEXTS = [None, "", " ", "  x ", "It's the the cat.", "the cat\n\n  sat \t　on 日本語 🙂🙂 <|endoftext|> it", "a▁b c", "\x00null", "unbroken" * 400,
         "the cat sat on the mat, " * 200, "line \nend\n", "the cat  sat"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(number, text, 1, "x", "y", "z") for number, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (None, "the cat", None, None, None, None), rows[4]], SCHEMA).repartition(3)


def plain_alignment(texts):
    """Per text: A ids, B ids, groups, links, token by token."""
    first = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=queries.tokenizer_file("piece_bpe_32k.model"))
    for text in texts:
        found = first.encode(" " + text, add_special_tokens=False) if text else None
        a, b = (found.ids, second.encode(text)) if text else ([], [])
        pieces = [re.sub("^<0x(..)>$", lambda m: chr(int(m[1], 16)) if second.is_byte(i) else m[0], second.id_to_piece(i)) for i in b]
        given = b"".join(p.encode("latin-1") if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces))
        if not text or given != (" " + text).encode():
            yield [], [], [], []
            continue
        alphabet = alignment._SIGN_BYTES
        assert bytes(alphabet[ord(sign)] for token in found.tokens for sign in token) == given
        owner_a = [place for place, token in enumerate(found.tokens) for _ in token]
        owner_b = [place for place, (i, p) in enumerate(zip(b, pieces)) for _ in (p if second.is_byte(i) else p.encode().replace("▁".encode(), b" "))]
        links = sorted(set(zip(owner_a, owner_b)))
        groups = []
        for one, other in links:
            if not groups or (one > max(groups[-1][0]) and other > max(groups[-1][1])):
                groups.append(([], []))
            for side, place in zip(groups[-1], (one, other)):
                if place not in side:
                    side.append(place)
        yield a, b, [([a[i] for i in x], [b[i] for i in y]) for x, y in groups], [(a[i], b[j]) for i, j in links]


def test_alignment_matches_a_byte_by_byte_version(spark, docs):
    with open(queries.tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as first, open(queries.tokenizer_file("piece_bpe_32k.model"), "rb") as second:
        vocabularies = first.read(), second.read()
    found = sorted(map(tuple, alignment.align_tokens(docs, *vocabularies).collect()), key=str)
    rows = docs.select("doc_id", "text").collect()
    aligned = list(plain_alignment([row.text for row in rows]))
    counts = Counter(link for *_, links in aligned for link in links)
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    expected = [(row.doc_id, len(a), len(b), len(groups), len(links), sum(counts[link] == best[link[1]] for link in links),
                 sum(counts[link] for link in links),
                 ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups))
                for row, (a, b, groups, links) in zip(rows, aligned)]
    assert found == sorted(expected, key=str)
    assert sum(row[1] == 0 for row in found) == 3  # null, empty, and the text with the sign that stands for spaces
    assert alignment.align_tokens(docs.limit(0), *vocabularies).count() == 0


def test_irregular_groups_of_random_cuts():
    random = np.random.default_rng(3)
    for size in (1, 5, 40, 300):
        ends = [sorted({*random.integers(1, 3 * size, size).tolist(), 3 * size}) for _ in range(2)]
        both = [0, *sorted(set(ends[0]) & set(ends[1]))]
        expected = []
        for low, high in zip(both, both[1:]):
            within = [[place for place, end in enumerate(own) if low < end <= high] for own in ends]
            if len(within[0]) + len(within[1]) > 2:
                expected.append([within[0][0], within[0][-1] + 1, within[1][0], within[1][-1] + 1])
        assert alignment.irregular_groups(*ends).tolist() == expected


def mined_plainly(rows, positives=5, negatives=10):
    usable = [(i, np.floor(np.array(v, dtype=float) * 256), label) for i, v, label in rows
              if i is not None and label is not None and v and None not in v and np.isfinite(v).all()]
    for anchor, vector, label in usable:
        if anchor % 4:
            continue
        scored = sorted((-int(vector @ other), i, own == label) for i, other, own in usable if i != anchor)
        for score, positive, _ in [row for row in scored if row[2]][:positives]:
            within = [(i, -s) for s, i, same in scored if not same and -30 * score <= -100 * s <= -90 * score][:negatives]
            yield from ((anchor, positive, rank, i, -score, s) for rank, (i, s) in enumerate(within, 1))


def test_hard_negatives_match_scoring_all_rows(spark):
    random = np.random.default_rng(4)
    centres = random.normal(size=(4, 12))
    # Few distinct values make ties; a third of the rows has one label.
    rows = [(n, [float(x) for x in np.round(centres[n % 4] / 2 + random.normal(size=12) / 3, 1)], 0 if n % 3 == 0 else int(random.integers(4)))
            for n in range(5000)]
    rows += [(None, [1.0] * 12, 1), (5001, None, 1), (5002, [1.0] * 12, None), (5003, [float("nan")] * 12, 1), (5004, [None, *[1.0] * 11], 1), (5005, [], 2)]
    few = [row for row in rows if row[0] is None or row[0] % 4 or row[0] < 120]
    frame = spark.createDataFrame([(*row, "x", 1) for row in few], "vec_id long, embedding array<double>, label int, part string, place int")
    found = hard_negatives.mine_hard_negatives(frame, "vec_id % 4 = 0").collect()
    assert sorted(map(tuple, found)) == sorted(mined_plainly(few)) and len(found) > 500
    assert hard_negatives.mine_hard_negatives(frame.limit(0), "vec_id % 4 = 0").count() == 0


def test_toxicity_on_held_out_labels(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet").select("doc_id", "toxic")
    scored = queries.toxicity_scores(spark, sf01).join(labels, "doc_id").where("held_out")
    right, clean_accused, rows = scored.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int")),
                                            F.count_if(F.expr("toxic = 0 AND predicted = 1")), F.count("*")).first()
    assert rows > 50 and right > 0.93 and clean_accused <= 0.02 * rows


def test_toxicity_without_labels_goes_by_the_word_lists(spark, docs):
    labels = docs.select("doc_id", F.lit(1).alias("toxic"))
    # Made-up insults, to see that a listed word counts although no label speaks of it.
    texts = spark.createDataFrame([("You IDIOT!",), ("the cat sat",), (None,), ("",)], "text string")
    for given in (labels.limit(0), labels.where("doc_id = 99")):
        model = toxicity.ToxicityClassifier.train(docs, given)
        scores = [row[0] for row in texts.select(model.score(F.col("text"))).collect()]
        assert scores[0] > 0.5 > max(scores[1:])


def test_voters_that_repeat_each_other_count_once():
    random = np.random.default_rng(5)
    truth = random.random(4000) < 0.3
    voters = [np.where(random.random(4000) < 0.85, truth, random.random(4000) < 0.3) for _ in range(4)]
    noise = random.random(4000) < 0.5
    votes = np.stack([*voters, *[noise] * 6], axis=1).astype(float)
    belief = toxicity.posterior_labels(votes, votes[:, :2].mean(axis=1))
    assert ((belief > 0.5) == truth).mean() > 0.93


def test_models_accept_columns_of_any_name(spark, docs):
    labels = docs.where("doc_id is not null").select("doc_id", (F.col("doc_id") % 2).alias("quality"), (F.col("doc_id") % 2).alias("toxic"), F.lit(1).alias("id"))
    for model in (quality.QualityClassifier.train(docs, labels), toxicity.ToxicityClassifier.train(docs, labels)):
        assert docs.select(model.score(F.col("text")).alias("score")).where("score between 0 and 1").count() == docs.count()
