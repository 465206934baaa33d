"""N-gram counting and Kneser-Ney scoring on the in-memory arrays of a single Spark task.

A count table has sorted 64-bit keys and one row of counts per key; rows with the same key are summed. A key's high
bits determine its shard and depend only on the last two words, so n-grams with the same suffix are co-located.

Nearly all rows contain only small values and are bit-packed into one int16 *code*; the rest get the code -1 and are
stored separately as *overflow rows*. Rows stay encoded from counting to scoring, unless they need to be summed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa

from routegraph.functions.packing import Message, MessagePart, pack, unpack
from routegraph.llm.ragged import bounds_of, parent_indices
from routegraph.llm.tasks import freeze_imports, release_memory, iter_slices_by_bytes
from routegraph.llm.words import TokenizedTexts, chain

# Keys, row codes and overflow rows.
CountTable = tuple[np.ndarray, np.ndarray, np.ndarray]

# COUNT is an n-gram's count and WORDS is that count times its length. The other columns describe it as a context:
# the sum of its successors' counts, that sum minus the number of successors, and how many have a count >= 2 and >= 3.
COUNT, WORDS, TOTAL, SURPLUS, TWICE, THRICE = range(6)
_N_COLUMNS = 6
_SMALL_COUNT_BITS = 2
_COLUMN_SHIFTS = _SMALL_COUNT_BITS * np.arange(_N_COLUMNS)
_SMALL_ROW_LOOKUP = (
    np.arange(1 << _SMALL_COUNT_BITS * _N_COLUMNS)[:, None] >> _COLUMN_SHIFTS
    & (1 << _SMALL_COUNT_BITS) - 1
).astype(np.int8)
_OCCURRENCES, _TABLE = range(2)
_CELLS_PER_KEY = 8

_START = np.uint64(0x57A27C0FFEE57A27)
_END = np.uint64(0xE4D0F7E87E4D0F7E)
_EMPTY_NGRAM_KEY = np.uint64(0x9B1D4C63A5E8F027)
_SHARD_MASK = np.uint64(0xFFFF << 48)


def _build_token_windows(
    texts: pa.Array, order: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return token hashes lagged by 0 to ``order - 1``, and the text offsets. Each text gets a trailing end token."""
    words = TokenizedTexts.of(texts, lower=False)
    bounds = words.bounds + np.arange(len(words.bounds))
    columns = [np.insert(words.hashes(), words.bounds[1:], _END)]
    for _ in range(order - 1):
        columns.append(np.roll(columns[-1], 1))
        columns[-1][bounds[:-1]] = _START
    return columns, bounds


def _compute_suffix_keys(
    columns: Sequence[np.ndarray], n_rows: int
) -> list[np.ndarray]:
    """Return the hash keys of each window's suffixes of length 0, 1, 2, ..."""
    keys = [np.full(1, _EMPTY_NGRAM_KEY)]
    for column in columns:
        hashes = chain(keys[-1], column)
        keys.append(
            keys[2] & _SHARD_MASK | hashes & ~_SHARD_MASK if len(keys) > 2 else hashes
        )
    return [np.broadcast_to(keys[0], n_rows), *keys[1:]]


def _sort_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the keys, and the sorted keys. Keys must be non-negative.

    ``sort`` is several times faster than ``argsort``, so the row index is packed into each key's low bits.
    The rare keys that differ only in those bits are reordered in a second pass.
    """
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    packed = keys.view(np.uint64) << np.uint64(
        64 - int(keys.max(initial=1)).bit_length()
    )
    packed &= ~index_mask
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    sort_idx = packed.view(np.int64)
    keys = keys.take(sort_idx)
    if (keys[1:] < keys[:-1]).any():
        fixup_idx = np.argsort(keys, kind="stable")
        return sort_idx.take(fixup_idx), keys.take(fixup_idx)
    return sort_idx, keys


def _is_run_start(keys: np.ndarray) -> np.ndarray:
    is_first = np.ones(len(keys), bool)
    np.not_equal(keys[1:], keys[:-1], out=is_first[1:])
    return is_first


def groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one row index per distinct key, in ascending key order, and the group ID of every row."""
    sort_idx, keys = _sort_keys(keys)
    is_first = _is_run_start(keys)
    group_ids = np.empty(len(keys), np.int64)
    unique_idx = sort_idx.take(np.flatnonzero(is_first))
    is_first[:1] = False
    group_ids[sort_idx] = np.cumsum(is_first)
    return unique_idx, group_ids


def _sum_by_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.bincount(group_ids, values).astype(np.int64)


def iter_shard_slices(keys: np.ndarray, n_shards: int) -> Iterator[tuple[int, slice]]:
    """Yield ``(shard, slice)`` for each non-empty shard of the sorted keys."""
    bounds = np.searchsorted(
        ((keys >> 48) * n_shards >> 16).view(np.int64), np.arange(n_shards + 1)
    )
    return (
        (int(shard), slice(bounds[shard], bounds[shard + 1]))
        for shard in np.flatnonzero(np.diff(bounds))
    )


def pack_keys(keys: np.ndarray, *arrays: np.ndarray) -> bytes:
    """Serialize sorted keys and their arrays, delta-encoding the keys to save space."""
    return pack(np.diff(keys, prepend=np.uint64(0)), *arrays)


def unpack_keys(data: bytes) -> list[np.ndarray]:
    """Deserialize the keys and arrays written by ``pack_keys``."""
    deltas, *arrays = unpack(data)
    return [np.cumsum(deltas), *arrays]


def _table(keys: np.ndarray, columns: dict[int, np.ndarray]) -> CountTable:
    """Encode the given columns as a count table; all other columns are 0."""
    codes = sum(
        values.astype(np.int16) << _SMALL_COUNT_BITS * column
        for column, values in columns.items()
    )
    overflow_idx = np.flatnonzero(
        reduce(np.bitwise_or, columns.values()) >= 1 << _SMALL_COUNT_BITS
    )
    codes[overflow_idx], overflow = -1, np.zeros(
        (len(overflow_idx), _N_COLUMNS), np.int64
    )
    for column, values in columns.items():
        overflow[:, column] = values.take(overflow_idx)
    return keys, codes, overflow


def _decode_row_codes(
    codes: np.ndarray, overflow: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each encoded row's index into a small lookup table, and that table's columns."""
    lookup_idx = codes.astype(np.int64)
    lookup_idx[np.flatnonzero(codes < 0)] = len(_SMALL_ROW_LOOKUP) + np.arange(
        len(overflow)
    )
    return lookup_idx, np.ascontiguousarray(
        np.concatenate([_SMALL_ROW_LOOKUP, overflow]).T
    )


def select_encoded_rows(
    codes: np.ndarray, overflow: np.ndarray, *selections: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the codes and overflow rows for each array of row indices."""
    overflow_pos = np.empty(len(codes), np.min_scalar_type(len(overflow)))
    overflow_pos[np.flatnonzero(codes < 0)] = np.arange(len(overflow))
    for row_idx in selections:
        selected = codes.take(row_idx)
        yield selected, overflow.take(
            overflow_pos.take(row_idx.take(np.flatnonzero(selected < 0))), axis=0
        )


def _merge_count_tables(tables: Iterable[CountTable]) -> CountTable:
    """Merge count tables into one sorted table, summing rows with the same key."""
    empty_table = _table(np.zeros(0, np.uint64), {COUNT: np.zeros(0, np.int64)})
    keys, codes, overflow = map(np.concatenate, zip(empty_table, *tables))
    sort_idx, keys = _sort_keys(keys)
    is_first = _is_run_start(keys)
    merged_codes = codes.take(sort_idx)
    needs_sum = ~is_first | (merged_codes < 0)
    needs_sum[:-1] |= ~is_first[1:]
    sum_idx = np.flatnonzero(needs_sum)
    lookup_idx, columns = _decode_row_codes(
        *next(select_encoded_rows(codes, overflow, sort_idx.take(sum_idx)))
    )
    bounds = np.flatnonzero(np.append(is_first.take(sum_idx), True))
    sums = {
        i: np.diff(bounds_of(column.take(lookup_idx)).take(bounds))
        for i, column in enumerate(columns)
    }
    positions, codes, overflow = _table(sum_idx.take(bounds[:-1]), sums)
    merged_codes[positions] = codes
    return keys[is_first], merged_codes[is_first], overflow


def _build_table_messages(table: CountTable, n_shards: int) -> Iterator[Message]:
    keys, codes, overflow = table
    for shard, span in iter_shard_slices(keys, n_shards):
        shard_overflow, overflow = np.split(
            overflow, [np.count_nonzero(codes[span] < 0)]
        )
        yield shard, _TABLE, pack_keys(keys[span], codes[span], shard_overflow)


def _get_windows_for_pass(
    texts: pa.Array, order: int, pass_index: int, n_passes: int
) -> np.ndarray:
    columns, bounds = _build_token_windows(texts, order)
    suffix_keys = _compute_suffix_keys(columns[:2], bounds[-1])[-1]
    selected_idx = np.flatnonzero(
        suffix_keys - suffix_keys // n_passes * n_passes == pass_index
    )
    return np.stack([column.take(selected_idx) for column in columns])


def build_occurrence_messages(
    batch: pa.RecordBatch, order: int, n_shards: int, pass_index: int, n_passes: int
) -> list[Message]:
    """Count this pass's highest-order n-grams in ``(text, text_key)`` rows by shard. Pass 0 also counts text keys."""
    windows = np.hstack(
        [
            _get_windows_for_pass(batch["text"][chunk], order, pass_index, n_passes)
            for chunk in iter_slices_by_bytes(batch["text"])
        ]
    )
    keys = _compute_suffix_keys(windows, windows.shape[1])[-1]
    unique_idx, group_ids = groups(keys)
    counts, messages = np.bincount(group_ids), []
    for shard, span in iter_shard_slices(keys[unique_idx], n_shards):
        words = windows.take(unique_idx[span], axis=1).ravel()
        unique_word_idx, word_ids = groups(words)
        messages.append(
            (
                shard,
                _OCCURRENCES,
                pack_keys(words[unique_word_idx], word_ids, counts[span]),
            )
        )
    if pass_index == 0:
        text_keys, text_counts = np.unique(
            batch["text_key"].to_numpy().view(np.uint64), return_counts=True
        )
        messages += _build_table_messages(
            _table(text_keys, {COUNT: text_counts}), n_shards
        )
    return messages


def _build_count_tables(
    windows: np.ndarray, counts: np.ndarray
) -> Iterator[CountTable]:
    """Derive count tables from the highest-order n-grams. Lower orders count distinct preceding words."""
    order = len(windows)
    for length in range(order, 0, -1):
        keys = _compute_suffix_keys(windows[:length], len(counts))[-1]
        prev_counts = counts
        unique_idx, group_ids = groups(keys)
        windows = windows[:length].take(unique_idx, axis=1)
        counts = (
            _sum_by_group(group_ids, prev_counts)
            if length == order
            else np.bincount(group_ids)
        )
        # Within a text, a highest-order context occurs as often as it appears as a suffix, so its total can be
        # computed in its own shard. Most highest-order n-grams occur once and then need no further context update.
        context_columns = (
            {TOTAL: _sum_by_group(group_ids, prev_counts)}
            if length == order - 1
            else {}
        )
        yield _table(
            keys[unique_idx], {COUNT: counts, WORDS: length * counts, **context_columns}
        )
        if length > 1:
            totals = counts * (windows[1] == _START) if length == order else counts
            update_idx = np.flatnonzero((totals > 0) | (counts > 1))
            context_keys = _compute_suffix_keys(
                windows[1:].take(update_idx, axis=1), len(update_idx)
            )[-1]
            update_counts = counts[update_idx]
            yield _table(
                context_keys,
                {
                    TOTAL: totals[update_idx],
                    SURPLUS: update_counts - 1,
                    TWICE: update_counts > 1,
                    THRICE: update_counts > 2,
                },
            )


def count_shard(
    order: int, n_shards: int, shard: int, parts: list[MessagePart]
) -> tuple[list[MessagePart], list[Message]]:
    """Aggregate a shard's ``build_occurrence_messages`` output into a local table and tables for the other shards."""
    freeze_imports()
    tables = [unpack_keys(data) for tag, data in parts if tag == _TABLE]
    batches = (unpack_keys(data) for tag, data in parts if tag == _OCCURRENCES)
    if occurrences := [
        (words[word_ids].reshape(order, -1), counts)
        for words, word_ids, counts in batches
    ]:
        tables += _build_count_tables(*map(np.hstack, zip(*occurrences)))
    messages = list(_build_table_messages(_merge_count_tables(tables), n_shards))
    return [message[1:] for message in messages if message[0] == shard], [
        message for message in messages if message[0] != shard
    ]


def merge_shard(
    shard: int, parts: list[MessagePart]
) -> tuple[list[MessagePart], list[Message]]:
    """Merge the partial tables that ``count_shard`` produced for a shard."""
    release_memory()
    return [
        (
            _TABLE,
            pack_keys(*_merge_count_tables(unpack_keys(data) for _, data in parts)),
        )
    ], []


def count_histogram(shard: int, parts: list[MessagePart]) -> Iterator[list[np.ndarray]]:
    """Yield ``(length, count, n_grams, total)`` columns. Counts are capped at 5; non-n-gram keys have length 0."""

    def build_histogram(columns: np.ndarray, n_rows: np.ndarray) -> list[np.ndarray]:
        bin_ids = columns[WORDS] // np.maximum(columns[COUNT], 1) * 6 + np.minimum(
            columns[COUNT], 5
        )
        n_grams = _sum_by_group(bin_ids, n_rows)
        totals = _sum_by_group(bin_ids, n_rows * columns[COUNT])
        nonempty_bins = np.flatnonzero(n_grams)
        return [
            *np.divmod(nonempty_bins, 6),
            n_grams[nonempty_bins],
            totals[nonempty_bins],
        ]

    # Only unigrams are counted in more than one pass, so only they need merging.
    unigram_tables = []
    for _, data in parts:
        keys, *encoded_rows = unpack_keys(data)
        lookup_idx, columns = _decode_row_codes(*encoded_rows)
        is_unigram = columns[WORDS] == columns[COUNT]
        unigram_idx = np.flatnonzero(is_unigram.take(lookup_idx))
        unigram_tables.append(
            (keys[unigram_idx], *next(select_encoded_rows(*encoded_rows, unigram_idx)))
        )
        yield build_histogram(
            columns, np.bincount(lookup_idx, minlength=len(is_unigram)) * ~is_unigram
        )
    lookup_idx, columns = _decode_row_codes(*_merge_count_tables(unigram_tables)[1:])
    yield build_histogram(columns, np.bincount(lookup_idx, minlength=columns.shape[1]))


class NgramCountIndex:
    """Key lookup over a set of serialized count tables."""

    def __init__(self, packed_tables: Iterable[bytes]) -> None:
        self._tables = list(map(unpack_keys, packed_tables))

    def _hits(self, keys: np.ndarray) -> Iterator[CountTable]:
        """Yield each table's matches, keyed by position in the sorted ``keys``. A bitmap filter skips most searches."""
        shift = (
            (int(keys[-1]) - int(keys[0])) // (2 * _CELLS_PER_KEY * len(keys))
        ).bit_length()
        buckets = (keys - keys[0] >> shift).view(np.int64)
        is_queried = np.zeros(buckets[-1] + 2, bool)
        is_queried[buckets] = True
        for table_keys, codes, overflow in self._tables:
            buckets = table_keys - keys[0]
            buckets >>= shift
            candidate_idx = np.flatnonzero(
                is_queried.take(buckets.view(np.int64), mode="clip")
            )
            candidate_keys = table_keys.take(candidate_idx)
            positions = np.searchsorted(keys, candidate_keys)
            match_idx = np.flatnonzero(
                keys.take(positions, mode="clip") == candidate_keys
            )
            yield positions.take(match_idx).view(np.uint64), *next(
                select_encoded_rows(codes, overflow, candidate_idx.take(match_idx))
            )

    def of(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return codes and overflow rows for one or more sorted keys, summed across tables. Missing keys get zeros."""
        positions, merged_codes, overflow = _merge_count_tables(self._hits(keys))
        codes = np.zeros(len(keys), np.int16)
        codes[positions.view(np.int64)] = merged_codes
        return codes, overflow


class TextNgrams:
    """The n-grams of a batch of ``(text, text_key)`` rows."""

    def __init__(self, batch: pa.RecordBatch, order: int) -> None:
        columns, self._bounds = _build_token_windows(batch["text"], order)
        start_keys = _compute_suffix_keys(np.full((order - 1, 1), _START), 1)
        text_keys = batch["text_key"].to_numpy().view(np.uint64)
        self._order = order
        self._keys = np.concatenate(
            [
                *_compute_suffix_keys(columns, self._bounds[-1])[1:],
                *start_keys,
                text_keys,
            ]
        )

    def distinct_keys(self) -> np.ndarray:
        """Return the sorted, deduplicated keys to look up for scoring."""
        keys = np.sort(self._keys)
        return keys.take(np.flatnonzero(_is_run_start(keys)))

    def scores(
        self,
        encoded_rows: Sequence,
        discounts: np.ndarray,
        vocab_stats: Sequence[float],
        held_out: bool,
    ) -> list:
        """Return each text's token count, log10 probability and whether it is in the training data.

        ``encoded_rows`` is the lookup result for ``distinct_keys``. ``discounts`` has a row per n-gram length and a
        column per count from 0 to 3. ``vocab_stats`` holds the vocabulary size and the sums of the unigram counts and
        discounts. With ``held_out``, a training text's own counts are subtracted first (leave-one-out).
        """
        order = self._order
        n_tokens = self._bounds[-1]
        text_idx = parent_indices(self._bounds)
        lookup_idx, (counts, _, totals, surplus, n2_plus, n3_plus) = _decode_row_codes(
            *encoded_rows
        )
        ngram_ids, start_ids, text_key_ids = np.split(
            groups(self._keys)[1], [order * n_tokens, order * (n_tokens + 1)]
        )
        ngram_ids, in_training = (
            ngram_ids.reshape(order, -1),
            counts[lookup_idx[text_key_ids]] > 0,
        )
        ngram_lookup_idx = lookup_idx.take(ngram_ids)
        held_idx = np.flatnonzero(in_training[text_idx] & held_out)
        held_text_idx = text_idx[held_idx]
        decrements = np.ones(len(held_idx))
        held_groups = [
            groups(held_text_idx * len(lookup_idx) + ids.take(held_idx))
            for ids in ngram_ids
        ]

        probability = np.zeros(n_tokens)
        backoff_weight = np.ones(n_tokens)
        for length in range(order, 0, -1):
            discount = discounts[length - 1]
            count = counts.take(ngram_lookup_idx[length - 1])
            if length > 1:
                context_idx = np.roll(ngram_lookup_idx[length - 2], 1)
                context_idx[self._bounds[:-1]] = lookup_idx[start_ids[length - 1]]
                delta1, delta2, delta3 = np.diff(discount)
                total = totals.take(context_idx)
                discount_mass = (
                    delta1 * (totals - surplus) + delta2 * n2_plus + delta3 * n3_plus
                ).take(context_idx)
                held_context_ids = np.where(
                    _is_run_start(held_text_idx),
                    held_text_idx,
                    np.roll(held_groups[length - 2][1], 1) + len(text_key_ids),
                )
            else:
                total, discount_mass = (
                    np.full(n_tokens, float(stat)) for stat in vocab_stats[1:]
                )
                held_context_ids = held_text_idx
            if len(held_idx):
                unique_idx, group_ids = held_groups[length - 1]
                old_count = count[held_idx[unique_idx]]
                removed_count = _sum_by_group(group_ids, decrements)
                new_count = old_count - removed_count
                group_context_ids = held_context_ids[unique_idx]
                removed_discount = (
                    discount[np.minimum(old_count, 3)]
                    - discount[np.minimum(new_count, 3)]
                )
                count[held_idx] = new_count[group_ids]
                total[held_idx] -= _sum_by_group(group_context_ids, removed_count)[
                    held_context_ids
                ]
                discount_mass[held_idx] -= np.bincount(
                    group_context_ids, removed_discount
                )[held_context_ids]
                decrements = np.zeros(len(held_idx))
                decrements[unique_idx] = new_count == 0
            divisor = np.maximum(total, 1)
            probability += (
                backoff_weight * (count - discount.take(np.minimum(count, 3))) / divisor
            )
            backoff_weight *= np.where(total > 0, discount_mass / divisor, 1)
        vocab_size = vocab_stats[0] - np.bincount(
            held_text_idx, decrements, len(text_key_ids)
        )
        probability += backoff_weight / (vocab_size[text_idx] + 1)
        return [
            np.diff(self._bounds),
            np.bincount(text_idx, np.log10(probability)),
            in_training,
        ]
