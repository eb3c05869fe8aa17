"""Suffix arrays by induced sorting, with numpy working on whole buckets."""

from __future__ import annotations

import numpy as np

SMALL = np.uint16(512)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of ``text`` (bytes) in lexicographic order.

    A suffix is small if it is less than the next one. Suffixes that are small
    after a large one are sorted first; the order of all others follows from
    theirs in two passes over the buckets of first characters.
    """
    if not len(text):
        return np.empty(0, np.int64)
    codes = np.append(text.astype(np.uint16) + 1, np.uint16(0))
    small = _small(codes)
    leftmost = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    by_part = _induced(codes, small, leftmost)
    is_leftmost = np.zeros(len(codes), bool)
    is_leftmost[leftmost] = True
    by_part = by_part[is_leftmost[by_part]]
    ranks = _ranks(_names(codes, by_part, leftmost))
    return _induced(codes, small, leftmost[np.argsort(ranks)])[1:]


def _index_type(count: int) -> type:
    """The type for places among ``count``; the shorter one keeps more of them in the processor's cache."""
    return np.int32 if count < 1 << 31 else np.int64


def _small(codes: np.ndarray) -> np.ndarray:
    rises = np.append(codes[:-1] < codes[1:], True)
    differs = np.append(codes[:-1] != codes[1:], True)
    # Equal neighbours are of the kind of the next that differ.
    at = np.where(differs, np.arange(len(codes)), len(codes))
    return rises[np.minimum.accumulate(at[::-1])[::-1]]


def _induced(codes: np.ndarray, small: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost small ones in order."""
    kinds = int(codes.max()) + 1
    sizes = np.bincount(codes, minlength=kinds)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    order = np.zeros(len(codes), _index_type(len(codes)))
    # The character before each suffix, raised by SMALL if the suffix from there is small.
    before = np.roll(codes + np.where(small, SMALL, np.uint16(0)), 1)
    before[0] = 2 * SMALL  # none

    def place(suffixes: np.ndarray, first: np.ndarray, room: np.ndarray, step: int) -> None:
        """Append to their buckets, which grow from ``room`` in direction ``step``."""
        if not len(suffixes):
            return
        counts = np.bincount(first, minlength=kinds)
        begins = room - step * (np.cumsum(counts) - counts)
        order[np.repeat(begins, counts) + step * np.arange(len(first))] = suffixes[np.argsort(first, kind="stable")]
        room += step * counts

    def place_large_before(found: np.ndarray) -> None:
        first = before[found]
        large = first < SMALL
        place(found[large] - 1, first[large], heads, 1)

    def place_small_before(found: np.ndarray) -> None:
        first = before[found]
        small = (first >= SMALL) & (first < 2 * SMALL)
        place(found[small] - 1, first[small] - SMALL, tails, -1)

    by_first = leftmost[np.argsort(codes[leftmost], kind="stable")]
    seeds = np.split(by_first, np.cumsum(np.bincount(codes[leftmost], minlength=kinds))[:-1])
    heads, tails = starts[:-1].copy(), starts[1:] - 1
    for bucket in np.flatnonzero(sizes).tolist():
        at = starts[bucket]
        while at < heads[bucket]:  # it grows while suffixes start with equal characters
            large, at = order[at : heads[bucket]], heads[bucket]
            place_large_before(large)
        place_large_before(seeds[bucket])
    for bucket in np.flatnonzero(sizes)[::-1].tolist():
        at = starts[bucket + 1] - 1
        while at > tails[bucket]:
            found, at = order[tails[bucket] + 1 : at + 1][::-1], tails[bucket]
            place_small_before(found)
        place_small_before(order[starts[bucket] : heads[bucket]][::-1])
    order[0] = len(codes) - 1
    return order


def _index_type(count: int) -> type:
    """The type for places among ``count``; the shorter one keeps more of them in the processor's cache."""
    return np.int32 if count < 1 << 31 else np.int64


def _small(codes: np.ndarray) -> np.ndarray:
    rises = np.append(codes[:-1] < codes[1:], True)
    differs = np.append(codes[:-1] != codes[1:], True)
    # Equal neighbours are of the kind of the next that differ.
    at = np.where(differs, np.arange(len(codes)), len(codes))
    return rises[np.minimum.accumulate(at[::-1])[::-1]]


def _induced(codes: np.ndarray, small: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost small ones in order."""
    kinds = int(codes.max()) + 1
    sizes = np.bincount(codes, minlength=kinds)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    order = np.zeros(len(codes), _index_type(len(codes)))

    def place(suffixes: np.ndarray, room: np.ndarray, step: int) -> None:
        """Append to their buckets, which grow from ``room`` in direction ``step``."""
        if not len(suffixes):
            return
        first = codes[suffixes]
        by_bucket = np.argsort(first, kind="stable")
        counts = np.bincount(first, minlength=kinds)
        rank = np.arange(len(first)) - np.repeat(np.cumsum(counts) - counts, counts)
        order[np.repeat(room, counts) + step * rank] = suffixes[by_bucket]
        room += step * counts

    by_first = leftmost[np.argsort(codes[leftmost], kind="stable")]
    seeds = np.split(by_first, np.cumsum(np.bincount(codes[leftmost], minlength=kinds))[:-1])
    heads, tails = starts[:-1].copy(), starts[1:] - 1
    for bucket in range(kinds):
        at = starts[bucket]
        while at < heads[bucket]:  # it grows while suffixes start with equal characters
            large, at = order[at : heads[bucket]], heads[bucket]
            before = large[large > 0] - 1
            place(before[~small[before]], heads, 1)
        before = seeds[bucket][seeds[bucket] > 0] - 1
        place(before[~small[before]], heads, 1)
    for bucket in range(kinds - 1, -1, -1):
        at = starts[bucket + 1] - 1
        while at > tails[bucket]:
            found, at = order[tails[bucket] + 1 : at + 1][::-1], tails[bucket]
            before = found[found > 0] - 1
            place(before[small[before]], tails, -1)
        large = order[starts[bucket] : heads[bucket]][::-1]
        before = large[large > 0] - 1
        place(before[small[before]], tails, -1)
    order[0] = len(codes) - 1
    return order


def _names(codes: np.ndarray, in_order: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """For each leftmost small suffix, the rank of its part up to the next one."""
    ends = np.append(leftmost[1:], len(codes) - 1)
    end_of = np.zeros(len(codes), np.int64)
    end_of[leftmost] = ends
    a, b = in_order[:-1], in_order[1:]
    length = end_of[a] - a
    same = length == end_of[b] - b
    left = np.flatnonzero(same)
    step = 0
    while len(left):
        equal = codes[a[left] + step] == codes[b[left] + step]
        same[left[~equal]] = False
        left = left[equal & (length[left] > step)]
        step += 1
    names = np.zeros(len(codes), np.int64)
    names[in_order] = np.concatenate([[0], np.cumsum(~same)])
    return names[leftmost]


def _ranks(names: np.ndarray) -> np.ndarray:
    """The order of the suffixes of ``names``.

    A suffix ranks at the first place among those that begin alike. Only suffixes that
    still share a rank are told apart, by the rank of what follows, twice as far each time.
    """
    count = len(names)
    ranks = np.zeros(count, np.int64)
    left, key, step = np.arange(count), names, 1
    while len(left):
        by_key = np.argsort(key)
        left, key = left[by_key], key[by_key]
        before = ranks[left]
        alike = np.maximum.accumulate(np.where(np.append(True, before[1:] != before[:-1]), np.arange(len(left)), 0))
        new = np.append(True, key[1:] != key[:-1])
        begins = np.flatnonzero(new)
        ranks[left] = np.repeat((before + np.arange(len(left)) - alike)[begins], np.diff(np.append(begins, len(left))))
        left = left[~(new & np.append(new[1:], True))]
        following = left + step
        inside = following < count
        key = ranks[left] * (count + 1)
        key[inside] += ranks[following[inside]] + 1
        step *= 2
    return ranks


def begins_anew(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Which suffixes in ``order`` differ in their first ``length`` characters from the one before.

    All must be that long. The last characters are compared first, as neighbours begin alike.
    """
    packed = _packed(text)
    new = np.ones(len(order), bool)
    same = np.arange(1, len(order))
    for at in sorted({*range(0, length - 7, 8), max(length - 8, 0)}, reverse=True):
        words = packed[order[same] + at] ^ packed[order[same - 1] + at]
        if length < 8:
            words <<= np.uint64(8 * (8 - length))
        same = same[words == 0]
    new[same] = False
    return new


def _packed(text: np.ndarray) -> np.ndarray:
    """The eight characters from each place on in one number, the first in its lowest byte."""
    packed = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    for width in (1, 2, 4):
        packed = packed[:-width] | (packed[width:] << np.uint64(8 * width))
    return packed


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each suffix by its start, the characters it shares with the one before it in ``order``.

    From one start to the next this falls by one at most. So only suffixes whose
    preceding characters differ are compared; the rest follows.
    """
    count = len(text)
    if not count:
        return np.empty(0, np.int64)
    previous = np.full(count, -1, _index_type(count))
    previous[order[1:]] = order[:-1]
    packed = _packed(text)
    starts = np.arange(count)
    compared = (previous >= 0) & (
        (starts == 0) | (previous == 0) | (text[starts - 1] != text[np.maximum(previous - 1, 0)])
    )
    shared = np.zeros(count, np.int64)
    left = np.flatnonzero(compared)
    at = 0
    while len(left):
        a, b = left + at, previous[left] + at
        inside = np.maximum(a, b) < count
        left, a, b = left[inside], a[inside], b[inside]
        differ = packed[a] ^ packed[b]
        low = differ & (~differ + np.uint64(1))
        same = np.where(differ == 0, 8, np.bitwise_count(low - np.uint64(1)) // 8)
        shared[left] += np.minimum(same, count - np.maximum(a, b))
        left = left[differ == 0]
        at += 8
    reach = np.where(compared, shared + starts, 0)
    shared = np.maximum.accumulate(reach) - starts
    return np.where(previous >= 0, np.maximum(shared, 0), 0)
