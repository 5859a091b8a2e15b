"""How likely a word is after the two words before it, by classes of words.

Each of the most common words is a class of its own, the others share a few classes
by their hash. A class is a short code of bits. Bit predictors that know the class
two words before, the one before, or both are combined by a :class:`Mixer`. The runs
of three classes are counted over all training texts in a table of fixed size, so no
word moves for it, and the chance of every class in every context is worked out once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablelearn.llm.bit_mixer import Mixer
from tablelearn.llm.counters import count_hashes
from tablelearn.llm.text import text_chunks, word_hashes, word_spans

CLASS_BITS = 7
CLASSES = 1 << CLASS_BITS

#: Classes that all but the most common words share.
SHARED = 32

#: The class of the mark that ends a text.
END = 0

_LEARN_AT_ONCE = 10_000


def class_table(common: np.ndarray) -> np.ndarray:
    """Class of a word by the top 16 bits of its hash; ``common`` has hashes, the most common word first."""
    table = (CLASSES - SHARED + np.arange(1 << 16) % SHARED).astype(np.uint8)
    own = common[: CLASSES - SHARED - 1]
    table[(own >> np.uint64(48))[::-1]] = np.arange(1, len(own) + 1)[::-1]
    return table


def class_runs(hashes: np.ndarray, first: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, run) of each word and end mark; a run joins the classes two before, one before and its own.

    ``first`` has each text's first word, and one entry more, as :func:`word_spans` gives it.
    """
    texts = len(first) - 1
    owner = np.repeat(np.arange(texts), np.diff(first) + 1)
    marks = first[1:] + np.arange(texts)
    inside = np.ones(len(owner), dtype=bool)
    inside[marks] = False
    own = np.full(len(owner), END, dtype=np.int64)
    own[inside] = table[hashes >> np.uint64(48)]
    one = np.append(END, own[:-1])
    two = np.append(END, one[:-1])
    two[np.append(0, marks[:-1] + 1)] = END
    return owner, (two << 2 * CLASS_BITS) | (one << CLASS_BITS) | own


def count_runs(docs: DataFrame, table: np.ndarray) -> np.ndarray:
    """How often each run of three classes occurs in the texts of ``docs``."""

    def runs(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, _, data, offsets in text_chunks(batch.column("text")):
            starts, ends, first = word_spans(data, offsets)
            yield class_runs(word_hashes(data, starts, ends), first, table)[1].astype(np.uint64)

    return count_hashes(docs.select("text"), runs, 3 * CLASS_BITS, lambda n: n.astype(np.float32)).reshape((CLASSES,) * 3)


def _by_node(runs: np.ndarray) -> np.ndarray:
    """Counts of 0 and 1 at each node of the classes' code; node 1 is its first bit, 2n and 2n + 1 follow n."""
    found = np.zeros((*runs.shape, 2), dtype=np.float32)
    while runs.shape[-1] > 1:
        pairs = runs.reshape(*runs.shape[:-1], -1, 2)
        found[..., pairs.shape[-2] : 2 * pairs.shape[-2], :] = pairs
        runs = pairs.sum(axis=-1)
    return found


def class_chances(runs: np.ndarray) -> np.ndarray:
    """log10 of each class's probability after any two classes, learned from the counts of all runs."""
    sums = [runs.sum(axis=(0, 1)), runs.sum(axis=1), runs.sum(axis=0), runs]
    counts = [_by_node(s) for s in sums]
    begins = np.cumsum([0, *[c.size // 2 for c in counts]])
    mixer = Mixer.start(np.concatenate([c.reshape(-1) for c in counts]), len(counts))

    def slots(context: np.ndarray, node: np.ndarray) -> list[np.ndarray]:
        two, one = context >> CLASS_BITS, context & (CLASSES - 1)
        return [begin + known * CLASSES + node for begin, known in zip(begins, (0, two, one, context))]

    # Each node of each context, with each bit that followed there.
    event = np.flatnonzero(mixer.counts[2 * begins[-2] :])
    event = np.random.default_rng(0).permutation(event)
    moved = np.full(mixer.weights.shape, 1e-3)
    for at in range(0, len(event), _LEARN_AT_ONCE):
        part = event[at : at + _LEARN_AT_ONCE]
        times = mixer.counts[2 * begins[-2] + part].astype(np.float64)
        mixer.learn(part & 1, slots(part // 2 // CLASSES, part // 2 % CLASSES), moved, times)

    chances = np.empty((CLASSES * CLASSES, CLASSES), dtype=np.float32)
    for at in range(0, len(chances), CLASSES):
        context = np.arange(at, at + CLASSES)
        one = mixer.chance(slots(np.repeat(context, CLASSES), np.tile(np.arange(CLASSES), CLASSES))).reshape(CLASSES, CLASSES)
        total = np.zeros((CLASSES, 1))
        for depth in range(CLASS_BITS):
            p = one[:, 1 << depth : 2 << depth]
            total = (total[:, :, None] + np.log10(np.stack([1 - p, p], axis=-1))).reshape(CLASSES, -1)
        chances[at : at + CLASSES] = total
    return chances
