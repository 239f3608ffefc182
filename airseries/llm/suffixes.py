"""External induced sorting: the suffix array of a long text with common-prefix values, kept on disk while it is built."""

from __future__ import annotations

import tempfile

import numpy as np

RECORD = np.dtype([("key", np.uint64), ("at", np.uint32), ("common", np.uint32)])
SYMBOL = np.uint64(32)  # a key is twice the first symbol, plus 1 for a seed, above the place in the order of the rest
RANGE = 1 << 16  # records of several symbols that are sorted together
IN_MEMORY = 1 << 22  # records that a queue holds before it writes them to disk
LAST = np.uint64((1 << 64) - 1)


class Scratch:
    """Files of one task, gone when it ends."""

    def __init__(self) -> None:
        self.folder = tempfile.TemporaryDirectory(prefix="suffixes-")

    def array(self, values: np.ndarray) -> np.ndarray:
        """The same values, read from disk as they are needed."""
        if values.nbytes < IN_MEMORY:
            return values
        with tempfile.NamedTemporaryFile(dir=self.folder.name, delete=False) as file:
            values.tofile(file)
        return np.memmap(file.name, values.dtype, mode="r+", shape=values.shape)


class Queue:
    """Priority queue of suffix records; nothing may be pushed below what was popped.

    Records wait in ranges of keys, on disk if there are many.  A range of a single leading symbol receives its
    records in order, so it is read piece by piece; a range of several is small and is sorted when its turn comes.
    """

    def __init__(self, counts: np.ndarray, scratch: Scratch) -> None:
        total = np.cumsum(np.repeat(counts, 2)) // RANGE
        large = np.repeat(counts > RANGE, 2)
        new = np.concatenate([[True], (total[1:] != total[:-1]) | large[1:] | large[:-1]])
        self.starts = np.flatnonzero(new).astype(np.uint64) << SYMBOL
        self.single = large[new]
        self.pieces: list[list] = [[] for _ in self.starts]
        self.file = tempfile.TemporaryFile(dir=scratch.folder.name)
        self.held = 0
        self.current = -1
        self.front = self.late = np.zeros(0, RECORD)

    def push(self, records: np.ndarray) -> None:
        if not len(records):
            return
        place = np.searchsorted(self.starts, records["key"], side="right") - 1
        order = np.argsort(place.astype(np.uint16) if len(self.starts) < 1 << 16 else place, kind="stable")
        records, place = records[order], place[order]
        cuts = np.flatnonzero(place[1:] != place[:-1]) + 1
        for start, end in zip([0, *cuts], [*cuts, len(records)]):
            own = place[start]
            if own == self.current and not self.single[own]:
                late = np.concatenate([self.late, records[start:end]])
                self.late = late[np.argsort(late["key"])]
            else:
                self.pieces[own].append(records[start:end])
                self.held += end - start
        if self.held > IN_MEMORY:
            self._write()

    def _write(self) -> None:
        self.file.seek(0, 2)
        for pieces in self.pieces[max(self.current, 0) :]:
            kept = [p for p in pieces if isinstance(p, tuple)]
            new = [p for p in pieces if not isinstance(p, tuple)]
            if new:
                joined = np.concatenate(new)
                kept.append((self.file.tell(), len(joined)))
                joined.tofile(self.file)
                self.file.flush()
            pieces[:] = kept
        self.held = 0

    def _read(self, piece) -> np.ndarray:
        if isinstance(piece, tuple):
            self.file.seek(piece[0])
            return np.fromfile(self.file, RECORD, piece[1])
        self.held -= len(piece)
        return piece

    def pop(self, count: int) -> np.ndarray:
        """The next records in order, about ``count``; none when the queue is empty."""
        while not len(self.front) and not len(self.late):
            if self.current >= 0 and self.pieces[self.current]:
                pieces, taken, n = self.pieces[self.current], 0, 0
                while taken < len(pieces) and n < count:
                    n += pieces[taken][1] if isinstance(pieces[taken], tuple) else len(pieces[taken])
                    taken += 1
                self.front = np.concatenate([self._read(p) for p in pieces[:taken]])
                del pieces[:taken]
                continue
            self.current += 1
            if self.current == len(self.pieces):
                return self.front
            if not self.single[self.current] and self.pieces[self.current]:
                joined = np.concatenate([self._read(p) for p in self.pieces[self.current]])
                self.pieces[self.current] = []
                self.front = joined[np.argsort(joined["key"])]
        part, self.front = self.front[:count], self.front[count:]
        if len(self.late):
            until = len(self.late) if not len(self.front) else np.searchsorted(self.late["key"], self.front["key"][0])
            part = np.concatenate([part, self.late[:until]])
            part = part[np.argsort(part["key"])]
            self.late = self.late[until:]
        return part

    def put_back(self, records: np.ndarray) -> None:
        """Return the last ones of those just popped."""
        if len(self.late):
            self.late = np.concatenate([records, self.late])
        elif self.single[self.current]:
            self.front = np.concatenate([records, self.front]) if len(self.front) else records
        else:
            self.late = records


class Minima:
    """The least common-prefix value since any earlier place in the order, as a stack of growing values."""

    def __init__(self) -> None:
        self.places, self.values = np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def since(self, places: np.ndarray) -> np.ndarray:
        return self.values[np.searchsorted(self.places, places, side="right")]

    def add(self, first: int, common: np.ndarray) -> None:
        least = np.minimum.accumulate(common[::-1])[::-1]
        ends = np.flatnonzero(np.append(least[1:] != least[:-1], True))
        kept = np.searchsorted(self.values, least[0])
        self.places = np.concatenate([self.places[:kept], first + ends])
        self.values = np.concatenate([self.values[:kept], least[ends]])


def least_between(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The least of ``values[start:end]`` for many ranges, none of them empty."""
    level = np.frexp((end - start).astype(np.float64))[1] - 1
    out = np.zeros(len(start), values.dtype)
    width, table = 1, values
    for k in range(int(level.max(initial=-1)) + 1):
        own = np.flatnonzero(level == k)
        out[own] = np.minimum(table[start[own]], table[end[own] - width])
        table = np.minimum(table[:-width], table[width:])
        width *= 2
    return out


def induce(text: np.ndarray, top: int | None, counts: np.ndarray, runs: np.ndarray, at: np.ndarray, common: np.ndarray, most: int, scratch: Scratch):
    """Order all suffixes that follow from sorted seeds, each of which puts the suffix before it in its place.

    A popped suffix pushes the one that starts a symbol earlier, with its first symbol and its successor's place as the
    key, unless that symbol is smaller.  Its common prefix with its neighbour is one more than the least value between
    the two successors.  ``top`` turns the order of symbols round.  ``runs`` has the last place of each run of a symbol.
    Yields places, common prefixes with the one before (``most`` at most), and whether each was a seed.
    """
    symbols = (lambda p: text[p].astype(np.int64)) if top is None else (lambda p: top - text[p].astype(np.int64))
    queue = Queue(counts if top is None else counts[::-1], scratch)
    for start in range(0, len(at), IN_MEMORY):
        part = np.empty(len(at[start : start + IN_MEMORY]), RECORD)
        part["at"], part["common"] = at[start : start + IN_MEMORY], common[start : start + IN_MEMORY]
        place = np.arange(start, start + len(part), dtype=np.uint64)
        part["key"] = (symbols(part["at"]).astype(np.uint64) * np.uint64(2) + np.uint64(1)) << SYMBOL | place
        queue.push(part)
    minima, newest = Minima(), np.full(len(counts), -1, np.int64)
    done, size, before = 0, 1024, None
    while len(part := queue.pop(size)):
        own = (part["key"] >> SYMBOL).astype(np.int64)
        seed, own = (own & 1).astype(bool), own >> 1
        place = part["at"].astype(np.int64)
        first = np.where(place > 0, symbols(np.maximum(place, 1) - 1), -1)
        pushes = first >= own + seed
        keys = (first.astype(np.uint64) << np.uint64(33)) | np.arange(done, done + len(part), dtype=np.uint64)
        # Stop before the first suffix that must come after one which this part has yet to push.
        reached = np.minimum.accumulate(np.where(pushes, keys, LAST))
        late = np.flatnonzero(part["key"][1:] > reached[:-1])
        n = int(late[0]) + 1 if len(late) else len(part)
        if n < len(part):
            queue.put_back(part[n:])
            size = max(512, 2 * n)
        else:
            size = min(4 * size, RANGE)
        part, seed, own, place = part[:n], seed[:n], own[:n], place[:n]
        shared = part["common"].copy()
        # Within a symbol, the first seed follows the last induced suffix; they share only the symbol's run.
        previous = np.concatenate([[before if before is not None else (-1, 0, True)], np.stack([own, place, seed], 1)[:-1]])
        meet = np.flatnonzero(seed & (previous[:, 2] == 0) & (previous[:, 0] == own))
        run = lambda p: runs[np.searchsorted(runs, p)] - p + 1
        shared[meet] = np.minimum(np.minimum(run(place[meet]), run(previous[meet, 1])), most)
        before = (own[-1], place[-1], seed[-1])

        source = np.flatnonzero(pushes[:n])
        if len(source):
            bucket = first[source]
            order = np.argsort(bucket.astype(np.uint8) if len(counts) <= 256 else bucket, kind="stable")
            source, bucket = source[order], bucket[order]
            follows = np.concatenate([[False], bucket[1:] == bucket[:-1]])
            value = np.zeros(len(source), np.uint32)
            inner = np.flatnonzero(follows)
            value[inner] = least_between(shared, source[inner - 1] + 1, source[inner] + 1) + 1
            outer = np.flatnonzero(~follows & (newest[bucket] >= 0))
            if len(outer):
                since = newest[bucket[outer]]
                here = np.minimum.accumulate(shared)[source[outer]]
                older = since < done - 1
                here[older] = np.minimum(here[older], minima.since(since[older]))
                value[outer] = here + 1
            last = np.append(~follows[1:], True)
            newest[bucket[last]] = done + source[last]
            pushed = np.empty(len(source), RECORD)
            pushed["key"], pushed["at"], pushed["common"] = keys[source], place[source] - 1, np.minimum(value, most)
            queue.push(pushed)
        minima.add(done, shared)
        done += n
        yield place, shared, seed


def _gathered(parts, seeds: bool, scratch: Scratch) -> tuple[np.ndarray, np.ndarray]:
    """The ordered places and common prefixes, without those of the seeds if ``seeds`` is false."""
    held, sizes, files = ([], []), [0], None
    for place, shared, seed in parts:
        own = slice(None) if seeds else ~seed
        held[0].append(place[own].astype(np.uint32))
        held[1].append(shared[own])
        sizes.append(sizes[-1] + len(held[1][-1]))
        if sizes[-1] - sizes[0] > IN_MEMORY:
            files = files or [tempfile.TemporaryFile(dir=scratch.folder.name) for _ in held]
            for values, file in zip(held, files):
                np.concatenate(values).tofile(file)
                values.clear()
            sizes[0] = sizes[-1]
    if not files:
        return tuple(np.concatenate([np.zeros(0, np.uint32), *values]) for values in held)
    for values, file in zip(held, files):
        np.concatenate([np.zeros(0, np.uint32), *values]).tofile(file)
        file.flush()
    return tuple(np.memmap(file, np.uint32, mode="r", shape=sizes[-1]) for file in files)


def _leftmost_smaller(text: np.ndarray) -> np.ndarray:
    """Places whose suffix is smaller than both neighbours', in order, with the last place."""
    found, rises = [], True
    for end in range(len(text) - 1, 0, -IN_MEMORY):
        start = max(0, end - IN_MEMORY)
        part = text[start : end + 1].astype(np.int64)
        step = np.append(np.sign(np.diff(part)), 1 if rises else -1)
        known = np.where(step != 0, np.arange(len(step)), len(step))
        step = step[np.minimum.accumulate(known[::-1])[::-1]]
        found.append(start + 1 + np.flatnonzero((step[1:] > 0) & (step[:-1] < 0)))
        rises = step[0] > 0
    return np.concatenate(found[::-1]) if found else np.zeros(1, np.int64)


def _names(text: np.ndarray, at: np.ndarray, alphabet: int) -> tuple[np.ndarray, int]:
    """A number for the text from each of the places ``at`` up to the next one, in the order of these texts."""
    bits = int(2 * alphabet).bit_length()
    width = 64 // bits
    length = np.append(np.diff(at) + 1, 1)
    name = np.zeros(len(at), np.int64)
    active, offset = np.arange(len(at)), 0
    while len(active):
        word = np.zeros(len(active), np.uint64)
        for k in range(width):
            inside = offset + k < length[active]
            place = np.where(inside, at[active] + offset + k, 0)
            symbol = text[place].astype(np.uint64) + np.uint64(1)
            # The last symbol of a piece marks its end, which sorts after a piece that goes on to fall.
            ends = offset + k == length[active] - 1
            digit = np.where(inside, symbol * np.uint64(2) - np.uint64(1) + ends.astype(np.uint64), 0)
            word = word << np.uint64(bits) | digit.astype(np.uint64)
        order = np.lexsort((word, name[active])) if offset else np.argsort(word)
        group, word = name[active][order], word[order]
        new = np.concatenate([[True], group[1:] != group[:-1]])
        changed = new | np.concatenate([[True], word[1:] != word[:-1]])
        starts = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
        ranks = np.maximum.accumulate(np.where(changed, np.arange(len(new)), 0))
        name[active[order]] = group + ranks - starts
        offset += width
        # Pieces that are alike end together, so a name is shared only by those that go on or only by those that don't.
        active = active[length[active] > offset]
    distinct, name = np.unique(name, return_inverse=True)
    return name, len(distinct)


def _extended(text: np.ndarray, a: np.ndarray, b: np.ndarray, common: np.ndarray, most: int) -> np.ndarray:
    """How far the suffixes at ``a`` and ``b`` agree, if they do for ``common`` symbols at least."""
    common = np.minimum(common, most)
    active = np.flatnonzero(common < most)
    while len(active):
        x, y = a[active] + common[active], b[active] + common[active]
        active = active[text[x] == text[y]]
        common[active] += 1
        active = active[common[active] < most]
    return common


def _sorted_in_memory(text: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """As ``suffix_array`` for a text that fits into memory, by doubling the length that is sorted."""
    n = len(text)
    rank, width = np.unique(text, return_inverse=True)[1].astype(np.int64), 1
    ranks, tied = [], np.arange(n)
    order = np.argsort(rank, kind="stable")
    first = np.searchsorted(rank[order], rank[order])
    rank = np.empty(n, np.int64)
    rank[order] = first
    while True:
        ranks.append(rank.astype(np.int32))
        if width >= most:
            break
        following = np.minimum(tied + width, n - 1)
        by = np.argsort(rank[tied] << 32 | rank[following])
        group, then = rank[tied][by], rank[following][by]
        new = np.concatenate([[True], group[1:] != group[:-1]])
        changed = new | np.concatenate([[True], then[1:] != then[:-1]])
        places = np.arange(len(by))
        moved = np.maximum.accumulate(np.where(changed, places, 0)) - np.maximum.accumulate(np.where(new, places, 0))
        rank = rank.copy()
        rank[tied[by]] = group + moved
        alone = changed & np.append(changed[1:], True)
        tied = tied[by][~alone]
        width *= 2
        if not len(tied):
            ranks.append(rank)
            break
    order = np.argsort(rank, kind="stable")
    common = np.zeros(n, np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        a, b = order[1:] + common[1:], order[:-1] + common[1:]
        inside = np.maximum(a, b) < n
        alike = inside & (ranks[k][np.minimum(a, n - 1)] == ranks[k][np.minimum(b, n - 1)])
        common[1:][alike] += 1 << k
    return order, common


def suffix_array(text: np.ndarray, alphabet: int, most: int, scratch: Scratch) -> tuple[np.ndarray, np.ndarray]:
    """The places of all suffixes in order, and how many symbols each has in common with the one before (``most`` at most).

    ``text`` holds numbers under ``alphabet`` and ends with its only 0.
    """
    n = len(text)
    if n == 1:
        return np.zeros(1, np.uint32), np.zeros(1, np.uint32)
    at = _leftmost_smaller(text)
    name, distinct = _names(text, at, alphabet)
    if distinct == len(at):
        order, names_common = np.argsort(name), np.zeros(len(at), np.int64)
    elif len(at) <= IN_MEMORY:
        order, names_common = _sorted_in_memory(name, most)
    else:
        order, names_common = suffix_array(scratch.array(name.astype(np.uint32)), distinct, most, scratch)
        order, names_common = order.astype(np.int64), names_common.astype(np.int64)
    seeds = at[order]
    known = at[order[1:] + names_common[1:]] - seeds[1:]
    common = np.concatenate([[0], _extended(text, seeds[1:], seeds[:-1], known, most)])
    counts = np.bincount(text, minlength=alphabet)
    runs = np.append(np.flatnonzero(text[1:] != text[:-1]), n - 1)
    falling, shared = _gathered(induce(text, None, counts, runs, seeds, common, most, scratch), False, scratch)
    shared = np.concatenate([[0], shared[:0:-1]]) if len(shared) else shared
    places, shared = _gathered(induce(text, alphabet - 1, counts, runs, falling[::-1], shared, most, scratch), True, scratch)
    # The last place has the least suffix; it isn't induced.
    return np.concatenate([[n - 1], places[::-1]]), np.concatenate([[0, 0], shared[:0:-1]])


def sparse_suffix_array(text: np.ndarray, wanted: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array of the ``wanted`` places only, for bytes that fit into memory.

    Returns these places in the order of the next ``most`` bytes, and ``most`` for each that agrees with the one before
    in all of them, else 0.  ``wanted`` has a flag for each place, and ``most`` is at least 8.

    Strings of eight bytes are ranked first.  The ranks of several such strings side by side, the last of which may
    overlap, are one number that ranks a longer string, and so on.  Each length is ranked only where a longer one needs it.
    """
    n = len(text)
    bits = n.bit_length()
    rounds, width = [], 8
    while width < most:
        longer = min(width * (63 // bits), most)
        rounds.append([*range(0, longer - width, width), longer - width])
        width = longer
    needed = [wanted]
    for offsets in reversed(rounds):
        places = np.zeros(n, bool)
        for offset in offsets:
            places[offset:] |= needed[-1][: max(n - offset, 0)]
        places[-1] = True  # stands for all places beyond the end
        needed.append(places)
    padded = np.zeros(n + 7, np.uint8)
    padded[:n] = text
    at = np.flatnonzero(needed.pop())
    key = np.ndarray(n, np.dtype(">u8"), padded, strides=(1,))[at].astype(np.uint64)
    rank = np.zeros(n, np.int32)
    for offsets in [*rounds, None]:
        order = np.argsort(key)
        key, at = key[order], at[order]
        new = np.append(True, key[1:] != key[:-1])[: len(key)]
        if offsets is None:
            return at, np.where(new, 0, most)
        rank[at] = np.cumsum(new, dtype=np.int32)
        at = np.flatnonzero(needed.pop())
        key = np.zeros(len(at), np.int64)
        for offset in offsets:
            key <<= bits
            key |= rank[np.minimum(at + offset, n - 1)]
