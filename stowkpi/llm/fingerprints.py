"""Document fingerprints from chains of content words after common words.

Common words are spread evenly over running text but rare in headings, menus
and link lists. So the chains of content words that follow them describe what a
document says rather than what surrounds it. Longer stretches without such a
chain, as in lists, are described by their runs of neighbouring words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from .words import bare_word_hashes, mix, slices, texts_of, word_hashes

#: Frequent function words of English, German, French and Spanish.
COMMON_WORDS = """
a an and are as at be but by for from had has have he her his i in is it its not of on or she that the their they this
to was we were which will with you
aber auf aus das dem den der des die ein eine einer er es für im ist mit nicht sich sie sind und von war wird zu zum
au aux ce cette dans des du elle est et il ils je la le les leur mais ne nous ou par pas pour qui que sa se ses son sont
sur un une vous
al como con de del el ella en era esta este ha las lo los más no o para pero por se ser sin su sus una y
""".split()

CHAIN_WORDS = 2
#: A chain spans at most this many words after its common word, and speaks for as many.
REACH = 8
LEAST = 0.05

_weights = np.random.Generator(np.random.PCG64(21)).integers(1, 2**63, CHAIN_WORDS + 1, dtype=np.uint64) \
    * np.uint64(2) + np.uint64(1)
_common = np.unique(word_hashes([word.encode() for word in COMMON_WORDS])[0])


def _signatures(values: np.ndarray) -> np.ndarray:
    return (mix(values) >> np.uint64(32)).astype(np.uint32).view(np.int32)


def signature_sets(texts: list[bytes]) -> list[np.ndarray]:
    """The sorted distinct signatures (int32) of each text.

    A signature is a common word, signs around it aside, and the next CHAIN_WORDS
    words that aren't common, if they are within REACH. Words that no such chain
    starts at or shortly before have a signature for every run of CHAIN_WORDS
    words instead, or one for the whole text if it is shorter. So all signatures
    depend on nearby words alone, and what an edit leaves as it was keeps its own.
    """
    hashes, offsets = word_hashes(texts)
    bare = bare_word_hashes(texts)
    spots = np.isin(bare, _common)
    content = np.flatnonzero(~spots)
    anchors = np.flatnonzero(spots)
    ends = np.repeat(offsets[1:], np.diff(offsets))
    follow = np.searchsorted(content, anchors)
    whole = follow + CHAIN_WORDS <= len(content)
    anchors, follow = anchors[whole], follow[whole]
    whole = content[follow + CHAIN_WORDS - 1] < np.minimum(ends[anchors], anchors + REACH + 1)
    anchors, follow = anchors[whole], follow[whole]
    chains = bare[anchors] * _weights[0]
    for place in range(CHAIN_WORDS):
        chains = chains + hashes[content[follow + place]] * _weights[place + 1]

    # The last chain that starts at or before each word; one of an earlier text doesn't count.
    latest = np.full(len(hashes), -1)
    latest[anchors] = anchors
    latest = np.maximum.accumulate(latest)
    places = np.arange(len(hashes))
    starts = np.repeat(offsets[:-1], np.diff(offsets))
    alone = (latest < starts) | (places - latest > REACH)
    alone &= (places + CHAIN_WORDS <= ends) | (places == starts)
    rest = places[alone]
    runs = np.zeros(len(rest), np.uint64)
    for place in range(CHAIN_WORDS):
        inside = rest + place < ends[rest]
        runs[inside] += hashes[rest[inside] + place] * _weights[place + 1]

    owned = np.concatenate((anchors, rest))
    order = np.argsort(owned, kind="stable")
    values = _signatures(np.concatenate((chains, runs)))[order]
    bounds = np.searchsorted(owned[order], offsets)
    return [np.unique(values[bounds[row]:bounds[row + 1]]) for row in range(len(texts))]


def _fingerprints(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for column in texts:
        sets = [np.empty(0, np.int32)]
        for part in slices(pa.record_batch([column], names=["text"]), "text"):
            sets += signature_sets(texts_of(part, "text"))
        ends = np.cumsum([len(own) for own in sets])
        yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(sets)))


def fingerprint(text: Column) -> Column:
    """The set of signatures of a text, sorted. Equal texts have equal sets; null counts as empty."""
    return arrow_udf(_fingerprints, "array<int>")(text)


def length_class(size: Column, least: float = LEAST) -> Column:
    """Partition of a set by its length. Sets two or more partitions apart are less alike than ``least``."""
    return F.floor(F.log(F.greatest(size, F.lit(1))) / F.lit(-math.log(least)))


def likeness(one: Column, other: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two fingerprints.

    Two empty sets are alike (1.0); an empty set is unlike any other (0.0).
    Searches among many fingerprints can set ``least``: then similarities below
    it are 0.0, and lengths alone rule out most unlike pairs, which aren't compared.
    """
    small, large = F.least(F.size(one), F.size(other)), F.greatest(F.size(one), F.size(other))
    common = F.size(F.array_intersect(one, other))
    similarity = common / (small + large - common)
    result = F.when(large == 0, 1.0)
    if least > 0:
        apart = (length_class(large, least) - length_class(small, least) > 1) | (small < large * F.lit(least))
        result = result.when(apart, 0.0).when(similarity < least, 0.0)
    return result.otherwise(similarity)
