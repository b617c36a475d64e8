"""A single shard of the inverted index, with top-k search by block-max WAND (Ding and Suel, 2011).

Documents are numbered by length and split into blocks, and each posting list stores its maximum impact per block. A
query's threshold is its k-th best score so far. Three pruning steps reduce the number of postings read:

- Pivot selection. The longest lists, whose combined maxima stay below the threshold, generate no candidates.
- Block skipping. A block is skipped in every list if the sum of its per-list maxima is below the threshold.
- Candidate pruning. A candidate is looked up in the lists before the pivot only if their block maxima could raise it to
  the threshold. Candidates with the highest upper bounds are scored first, which raises the threshold for the rest.

Each step is vectorized over all lists or blocks, whereas the original algorithm advances one cursor at a time.

Posting lists of frequent terms cover every block, so a query with many such terms cannot skip any. These lists also
store a one-byte upper bound per document, which is much faster to sum than postings. Only the remaining candidates
are looked up.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from thermotel.llm.texts import Texts, lengths_to_offsets, concat_ranges
from thermotel.llm.words import Words

DOCS_PER_BLOCK = 128
# The maxima of the lists before the pivot may sum to this fraction of the threshold. Values closer to 1 scan fewer
# postings but prune very few candidates, and a lookup costs more than continuing the scan.
_PIVOT_FRACTION = 0.35
# Bypass block skipping when the list maxima sum to more than this multiple of the required score: too few blocks qualify.
_SKIPPING_LIMIT = 4
# A query without a threshold seeds one from its shortest lists, covering this fraction of its postings.
_SEED_FRACTION = 0.02
# A posting list is long if it contains at least this fraction of the shard's documents.
_LONG_LIST_FRACTION = 1 / 16
# Use per-document upper bounds when a query has at least this many long lists after its pivot.
_LONG_LIST_COUNT_THRESHOLD = 8
# Long-list term scores are rounded up to _LEVELS levels, so the sum over _LISTS_PER_BYTE lists fits in one byte.
_LEVELS, _LISTS_PER_BYTE = 63, 4

_LOOKUPS_PER_BATCH = 1 << 20
_MIN_SCORE = np.finfo(float).tiny
_POSTING_DTYPE = np.dtype("<u4")


@dataclass(frozen=True)
class Bm25:
    """BM25 scoring, with weights and impacts rounded up to multiples of 2 ** -19 (about six decimal places).

    Their products then sum without rounding error, so scores are independent of sharding and summation order,
    and identical documents tie exactly.
    """

    documents: int
    mean_length: float
    k1: float = 1.2
    b: float = 0.75

    def weights(self, doc_frequencies: np.ndarray) -> np.ndarray:
        return _quantize(
            np.log1p((self.documents - doc_frequencies + 0.5) / (doc_frequencies + 0.5))
        )

    def impacts(self, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        saturation = self.k1 * (1 - self.b + self.b * lengths / self.mean_length)
        return _quantize(counts * (self.k1 + 1) / (counts + saturation))


def _quantize(values: np.ndarray) -> np.ndarray:
    return np.ceil(values * 2**19) / 2**19


class Postings(NamedTuple):
    """Postings for one chunk of texts: parallel ``docs``, ``terms`` and ``counts``, plus each text's length in words."""

    dictionary: pa.Array
    docs: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, words: Words) -> "Postings":
        return cls(words.dictionary, *words.counts(), np.diff(words.firsts))


class QueryBatch(NamedTuple):
    """A batch of queries. Query ``i`` is ``terms[offsets[i]:offsets[i + 1]]``, indices into ``vocabulary`` and ``weights``."""

    vocabulary: pa.Array
    weights: np.ndarray
    terms: np.ndarray
    offsets: np.ndarray


def build_shard(keys: pa.Array, chunks: Sequence[Postings]) -> dict:
    """Build the columns of one shard from the keys and postings of its chunks."""
    dictionaries, docs, terms, counts, lengths = zip(*chunks)
    merged = pa.concat_arrays(dictionaries).dictionary_encode()
    term_bases, doc_bases = (
        lengths_to_offsets(np.array([len(part) for part in parts]))
        for parts in (dictionaries, lengths)
    )
    terms = merged.indices.to_numpy()[
        np.concatenate([ids + base for ids, base in zip(terms, term_bases)])
    ]
    length_order = np.concatenate(lengths).argsort(kind="stable")
    docs = length_order.argsort()[
        np.concatenate([ids + base for ids, base in zip(docs, doc_bases)])
    ]
    order = (terms.astype(np.int64) << 32 | docs).argsort()
    return {
        "keys": to_single_list_array(keys.take(length_order)),
        "lengths": to_single_list_array(np.concatenate(lengths)[length_order]),
        "terms": to_single_list_array(merged.dictionary),
        "frequencies": to_single_list_array(
            np.bincount(terms, minlength=len(merged.dictionary))
        ),
        "docs": [docs[order].astype(_POSTING_DTYPE).tobytes()],
        "counts": [np.concatenate(counts)[order].astype(_POSTING_DTYPE).tobytes()],
    }


def to_single_list_array(values: pa.Array | np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


class _RaggedArray:
    """An array split at fixed offsets. Uses Arrow to gather slices with bulk copies, which NumPy cannot do."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        self._dtype = values.dtype
        self._slices = Texts(
            values.view(np.uint8), offsets * values.itemsize
        ).to_arrow()

    def joined(self, indices: pa.Array) -> np.ndarray:
        return np.frombuffer(
            pc.call_function("array_take", [self._slices, indices]).buffers()[2],
            self._dtype,
        )


class _DensePostings:
    """Long posting lists stored as dense matrices with one cell per document, so at most 16 cells per posting.

    One matrix holds the index of each term score. The other holds the score quantized upwards, with 0 only if absent.
    """

    def __init__(
        self,
        sizes: np.ndarray,
        docs: np.ndarray,
        term_scores: np.ndarray,
        doc_count: int,
    ):
        self.is_long = sizes >= _LONG_LIST_FRACTION * doc_count
        long_mask = self.is_long.repeat(sizes)
        self._rows = self.is_long.cumsum() - 1
        rows = self._rows.repeat(sizes * self.is_long)
        docs = docs[long_mask]
        term_scores = term_scores[long_mask]
        self._gains = np.append(0.0, term_scores)
        self._step = _quantize(term_scores.max(initial=1.0) / _LEVELS)
        self._places = np.zeros((doc_count, self.is_long.sum()), _POSTING_DTYPE)
        self._places[docs, rows] = np.arange(1, len(self._gains))
        self._levels = np.zeros(self._places.shape[::-1], np.uint8)
        self._levels[rows, docs] = np.ceil(term_scores / self._step)

    def gains_of(self, terms: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Return the exact total score that ``terms`` contribute to each of ``docs``."""
        return self._gains.take(
            self._places.take(docs, 0).take(self._rows[terms], 1)
        ).sum(axis=1)

    def bounds(self, terms: np.ndarray) -> np.ndarray:
        """Return an upper bound on the total score that ``terms`` contribute to each document in the shard."""
        rows = self._rows[terms]
        total = np.zeros(self._levels.shape[1], np.min_scalar_type(_LEVELS * len(rows)))
        for start in range(0, len(rows), _LISTS_PER_BYTE):
            total += np.add.reduce(
                self._levels.take(rows[start : start + _LISTS_PER_BYTE], 0),
                dtype=np.uint8,
            )
        return total * self._step

    def bounds_of(self, terms: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Compute :meth:`bounds` for a small subset of documents."""
        return (
            self._levels.take(
                self._rows[terms, None] * self._levels.shape[1] + docs
            ).sum(axis=0)
            * self._step
        )


class Shard:
    """The posting lists of a stored shard that ``queries`` need, scored with corpus-wide statistics.

    A *run* is the part of one posting list within one block. ``postings_asked`` counts the postings in each query's
    lists, and ``postings_read`` counts those actually read, plus one per lookup. Of those, ``postings_bounded`` were
    read only as a one-byte upper bound.
    """

    def __init__(
        self,
        row: pa.RecordBatch,
        scorer: Bm25,
        queries: QueryBatch,
        block_docs: int = DOCS_PER_BLOCK,
    ):
        self.keys = row["keys"].flatten()
        self.queries = queries
        self.block_docs = block_docs
        self.postings_asked = self.postings_read = self.postings_bounded = 0
        self._key_ranks = pc.sort_indices(self.keys).to_numpy().argsort()
        self._blocks = -(-len(self.keys) // block_docs)

        # From here on, lists are indexed by the query vocabulary. Terms missing from the shard get an empty list.
        term_ids = pc.index_in(queries.vocabulary, row["terms"].flatten())
        frequencies = row["frequencies"].flatten()
        lengths = row["lengths"].flatten().to_numpy()
        self._sizes = frequencies.take(term_ids).fill_null(0).to_numpy()
        postings = (
            np.frombuffer(row[name][0].as_buffer(), _POSTING_DTYPE)
            for name in ("docs", "counts")
        )
        docs, counts = (
            _RaggedArray(values, lengths_to_offsets(frequencies.to_numpy())).joined(
                term_ids
            )
            for values in postings
        )
        self._gains = scorer.impacts(counts, lengths[docs]) * queries.weights.repeat(
            self._sizes
        )
        # Encode (term, document) as a single ascending key for binary search.
        self._entries = (np.arange(len(term_ids)) * self._blocks * block_docs).repeat(
            self._sizes
        ) + docs

        run_starts = np.flatnonzero(np.diff(self._entries // block_docs, prepend=-1))
        self._by_list, self._by_run = (
            [_RaggedArray(values, offsets) for values in (docs, self._gains)]
            for offsets in (
                lengths_to_offsets(self._sizes),
                np.append(run_starts, len(docs)),
            )
        )
        self._run_blocks = docs[run_starts].astype(np.intp) // block_docs
        self._run_maxima = np.maximum.reduceat(self._gains, run_starts)
        self._first_runs = run_starts.searchsorted(lengths_to_offsets(self._sizes))
        self._run_counts = np.diff(self._first_runs)
        self._maxima = np.maximum.reduceat(
            np.append(self._run_maxima, 0.0), self._first_runs
        )
        self._long = _DensePostings(self._sizes, docs, self._gains, len(self.keys))

    def search(
        self, min_scores: np.ndarray, k: int
    ) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        """Return the query index, key and score of each query's top k documents, excluding those below its minimum score."""
        in_shard = self._sizes[self.queries.terms] > 0
        terms = self.queries.terms[in_shard].astype(np.intp)
        hits = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        for query, (start, end) in enumerate(
            pairwise(lengths_to_offsets(in_shard)[self.queries.offsets].tolist())
        ):
            if start < end:
                docs, scores = self._best(terms[start:end], min_scores[query], k)
                hits.append((np.full(len(docs), query), docs, scores))
        query, doc, score = map(np.concatenate, zip(*hits))
        return query, self.keys.take(doc), score

    def _best(
        self, terms: np.ndarray, min_score: float, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        sizes = self._sizes[terms]
        terms = terms[(-sizes).argsort()]
        self.postings_asked += sizes.sum()
        cumulative_max = self._maxima[terms].cumsum()
        num_long = np.count_nonzero(self._long.is_long[terms])

        if (
            num_long
            - (pivot := cumulative_max.searchsorted(_PIVOT_FRACTION * min_score))
            >= _LONG_LIST_COUNT_THRESHOLD
        ):
            unscored, (docs, scores, bounds) = terms[
                :num_long
            ], self._candidates_by_document(terms, pivot, num_long, min_score, k)
        else:
            threshold = min_score or self._first_threshold(terms, k)
            pivot = cumulative_max.searchsorted(_PIVOT_FRACTION * threshold)
            unscored, (docs, scores, bounds) = terms[:pivot], self._candidates(
                terms, pivot, threshold
            )
        if not len(docs):
            return docs, scores
        if len(docs) > 4 * k:
            is_candidate = bounds >= self._lowest_of_best(
                unscored, docs, scores, bounds, k
            )
            docs = docs[is_candidate]
            scores = scores[is_candidate]
        scores = scores + self._looked_up(unscored, docs)
        top_k = np.lexsort((self._key_ranks[docs], -scores))[
            : min(k, np.count_nonzero(scores >= min_score))
        ]
        return docs[top_k], scores[top_k]

    def _first_threshold(self, terms: np.ndarray, k: int) -> float:
        suffix_sizes = self._sizes[terms][::-1].cumsum()[::-1]
        pivot = max(
            np.count_nonzero(
                suffix_sizes >= max(_SEED_FRACTION * suffix_sizes[0], 2 * k)
            )
            - 1,
            0,
        )
        docs, scores, bounds = self._candidates(terms[pivot:], 0, 0.0)
        return (
            self._lowest_of_best(terms[:pivot], docs, scores, bounds, k)
            if len(docs) >= k
            else 0.0
        )

    def _candidates(
        self, terms: np.ndarray, pivot: int, threshold: float
    ) -> tuple[np.ndarray, ...]:
        """Return the documents that may reach the threshold, their partial scores from ``terms[pivot:]``, and upper bounds."""
        unread_bounds = self._block_maxima(self._runs(terms[:pivot]))
        docs, term_scores = self._postings(terms[pivot:], threshold - unread_bounds)
        self.postings_read += len(docs)
        # Group sparse postings by sorting. Dense postings cover most documents, so accumulate them directly by document id.
        unique_docs, docs = (
            np.unique(docs, return_inverse=True)
            if 8 * len(docs) < len(self.keys)
            else (None, docs)
        )
        sums = np.bincount(docs, term_scores)
        candidates = (
            sums >= max(threshold - unread_bounds.max(), _MIN_SCORE)
        ).nonzero()[0]
        docs = candidates if unique_docs is None else unique_docs[candidates]
        scores = sums[candidates]

        bounds = scores + unread_bounds[docs // self.block_docs]
        is_candidate = bounds >= threshold
        return docs[is_candidate], scores[is_candidate], bounds[is_candidate]

    def _candidates_by_document(
        self, terms: np.ndarray, pivot: int, num_long: int, threshold: float, k: int
    ) -> tuple[np.ndarray, ...]:
        """Like :meth:`_candidates`, but the first ``num_long`` lists contribute only to the bounds, not the scores."""
        docs, term_scores = (
            ragged.joined(pa.array(terms[num_long:])) for ragged in self._by_list
        )
        scores = np.bincount(docs, term_scores, len(self.keys))
        bounds = scores + self._long.bounds(terms[pivot:num_long])
        unread_bound = self._maxima[terms[:pivot]].sum()
        docs = (bounds >= max(threshold - unread_bound, _MIN_SCORE)).nonzero()[0]
        if len(docs) > 4 * k:
            threshold = max(
                threshold,
                self._lowest_of_best(
                    terms[:num_long], docs, scores[docs], bounds[docs], k
                ),
            )
            docs = docs[bounds[docs] >= threshold - unread_bound]
        self.postings_bounded += self._sizes[terms[pivot:num_long]].sum()
        self.postings_read += self._sizes[terms[pivot:]].sum() + pivot * len(docs)

        bounds = bounds[docs] + self._long.bounds_of(terms[:pivot], docs)
        is_candidate = bounds >= threshold
        return docs[is_candidate], scores[docs[is_candidate]], bounds[is_candidate]

    def _postings(
        self, terms: np.ndarray, required_scores: np.ndarray
    ) -> list[np.ndarray]:
        """Return the documents and term scores for ``terms``. Blocks that cannot reach their required score may be skipped."""
        if self._maxima[terms].sum() > _SKIPPING_LIMIT * required_scores.max():
            ragged_arrays, indices = self._by_list, pa.array(terms)
        else:
            runs = self._runs(terms)
            is_candidate_block = self._block_maxima(runs) >= required_scores
            ragged_arrays, indices = self._by_run, pa.array(
                runs[is_candidate_block[self._run_blocks[runs]]]
            )
        return [ragged.joined(indices) for ragged in ragged_arrays]

    def _runs(self, terms: np.ndarray) -> np.ndarray:
        return concat_ranges(self._first_runs[terms], self._run_counts[terms])

    def _block_maxima(self, runs: np.ndarray) -> np.ndarray:
        return np.bincount(self._run_blocks[runs], self._run_maxima[runs], self._blocks)

    def _lowest_of_best(
        self,
        terms: np.ndarray,
        docs: np.ndarray,
        scores: np.ndarray,
        bounds: np.ndarray,
        k: int,
    ) -> float:
        """Fully score the k candidates with the highest bounds. Return the minimum, a lower bound on the k-th best score."""
        top_k = bounds.argpartition(-k)[-k:]
        return (scores[top_k] + self._looked_up(terms, docs[top_k])).min()

    def _looked_up(self, terms: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Look up the score that ``terms`` contribute to each document, using binary search for short lists."""
        is_long = self._long.is_long[terms]
        batch_size = _LOOKUPS_PER_BATCH // len(docs) + 1
        scores = self._long.gains_of(terms[is_long], docs)
        short_terms = terms[~is_long]
        for start in range(0, len(short_terms), batch_size):
            lookup_keys = (
                short_terms[start : start + batch_size, None]
                * (self._blocks * self.block_docs)
                + docs
            )
            positions = np.minimum(
                self._entries.searchsorted(lookup_keys), len(self._entries) - 1
            )
            scores += (
                self._gains[positions] * (self._entries[positions] == lookup_keys)
            ).sum(axis=0)
        self.postings_read += len(terms) * len(docs)
        return scores
