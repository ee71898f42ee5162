"""Compression of token ids by an adaptive range coder that mixes contexts.

A block of ids is coded from a fresh model, so it can be read alone.  For each id the
model gives a share of the code range to the id that followed the last two ids before
(order 2), one to the id that followed the last id before (order 1), and the rest to two
counts of single ids (order 0): the ids of the block so far, and a frequency table of all
blocks that are coded together.  How much each of them gets follows how often it was right.

Many blocks are coded side by side with array operations.  The model learns after every
few ids, not after each one.  So the coder, which knows the ids, predicts that many at
once, and only the few steps that narrow the range are taken id by id.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK_IDS = 2048
BLOCKS_AT_ONCE = 2048
PREDICTED_AT_ONCE = 128  # blocks whose tables fit a processor's cache
PARTS = 28  # the code range is cut into 2 ** PARTS parts
TABLE = 11  # bits of the tables that hold what followed a context
LEARNT = 64  # ids after which the model learns
HEADER = 8  # bytes: number of ids and their checksum
_ALL = 1 << PARTS
_STATES = 32
_NEXT = np.array([1, 1, 1, 1, 1, 2, 3, 3], dtype=np.int32)  # trust after a wrong and a right guess
_PARTS, _30, _32 = np.uint64(PARTS), np.uint64(30), np.uint64(32)
_NARROW = np.uint64(1 << 30)


def _prior() -> np.ndarray:
    """How often order 2, order 1 and neither are right in each state, as if seen before."""
    state = np.arange(_STATES)
    right = np.array([0, 6, 16, 28])
    two, one, same = right[state >> 2 & 3], right[state & 3], state >= 16
    two = np.where(same, 32 - (32 - two) * (32 - one) // 32, two)
    one = np.where(same | (one == 0), 0, 1 + (32 - two) * one // 32)
    return np.stack([two, one, 34 - two - one])


def _divided(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whole quotients.  Exact for a below 2 ** 50 and b up to 2 ** 28 if they are below 2 ** 23; faster than ``//``."""
    return (a / b).astype(np.int64)


class _Table:
    """Share of each distinct id in the range of those that are new to a block.

    Ids are numbered from one, in the order of their counts, of which the leading three
    bits are kept.  So the number at a place is found among a few levels of equal shares.
    """

    def __init__(self, packed: bytes):
        data = np.frombuffer(zlib.decompress(packed), dtype=np.uint8)
        n = len(data) // 5
        names = np.cumsum(np.ascontiguousarray(data[:4 * n].reshape(4, n).T).view("<u4").ravel(), dtype=np.int64)
        order = np.argsort(data[4 * n:], kind="stable")
        self.names = np.concatenate([[0], names[order]])
        levels, sizes = np.unique(data[4 * n:], return_counts=True)
        levels = levels.astype(np.int64)
        weights = (levels & 3) + 4 << (levels >> 2)
        self.bits = min(22, max(16, n.bit_length() + 2))
        self.share = 1 + weights * ((1 << self.bits) - n) // max(1, (weights * sizes).sum())
        self.number = 1 + np.cumsum(sizes) - sizes
        self.start = np.cumsum(self.share * sizes) - self.share * sizes
        self.starts = np.concatenate([[0, 0], np.cumsum(np.repeat(self.share, sizes))])

    @staticmethod
    def pack(names: np.ndarray, counts: np.ndarray) -> bytes:
        power = np.frexp(counts)[1] - 1
        levels = power * 4 + (counts * 4 >> power) - 4
        gaps = np.diff(names, prepend=0).astype("<u4")
        return zlib.compress(gaps.view(np.uint8).reshape(-1, 4).T.tobytes() + levels.astype(np.uint8).tobytes(), 6)

    def numbers(self, places: np.ndarray) -> np.ndarray:
        level = np.searchsorted(self.start, places, "right") - 1
        return self.number.take(level) + _divided(places - self.start.take(level), self.share.take(level))


class _Model:
    """Predictions for the next ids of each block; coder and decoder feed it the same ids.

    Arrays have a column for each block.  The coder passes a row for each id up to the next
    learning, the decoder a single one.
    """

    def __init__(self, blocks: int, bits: int):
        self.rows = np.arange(blocks)
        #: What followed a context, and in the lowest two bits how far to trust it, from 1 to 3; 0 if nothing did yet.
        self.after_two, self.after_one = (np.zeros(blocks << TABLE, dtype=np.int32) for _ in range(2))
        self.right = np.repeat(_prior(), blocks, axis=1)
        self.old, self.other = np.full(blocks, 8), np.full(blocks, 16)
        self.unit = 1 << bits  # the least share for new ids, so that each of them has a part
        self.slots = 0
        self._share()

    def _share(self) -> None:
        known = _ALL - max(_ALL >> 6, 2 * self.unit)
        part = known / self.right.sum(axis=0)
        self.share_two, self.share_one = ((part * right).astype(np.int64) for right in self.right[:2])
        self.share_old = np.maximum((self.old << 12) // self.other, 64)

    def predict(self, last: np.ndarray, before: np.ndarray) -> None:
        n = last.shape[-1]
        shift, last = self.rows[:n] << TABLE, last * np.int32(40503)
        self.at_two = shift + ((last + before * np.int32(30011) >> 3) & (1 << TABLE) - 1)
        self.at_one = shift + (last >> 4 & (1 << TABLE) - 1)
        self.hit_two, self.hit_one = self.after_two.take(self.at_two), self.after_one.take(self.at_one)
        self.two, self.one = self.hit_two >> 2, self.hit_one >> 2
        state = (self.two == self.one).astype(np.int32) << 4 | (self.hit_two & 3) << 2 | self.hit_one & 3
        self.state = state * len(self.rows) + self.rows[:n]
        self.to_two = self.share_two.take(self.state)
        self.known = self.to_two + self.share_one.take(self.state)
        if self.slots:
            self.slot = (_ALL - self.unit - self.known) * self.share_old[:n] >> 11 + self.slots.bit_length()
            self.new = self.known + self.slot * self.slots
        else:
            self.slot, self.new = self.known, self.known

    def learn(self, ids, at_two, at_one, hit_two, hit_one, state, old) -> None:
        """Take in ids with what was predicted for them, and which of them came from the block's history."""
        in_two, in_one = hit_two >> 2 == ids, hit_one >> 2 == ids
        for after, at, hit, right in ((self.after_two, at_two, hit_two, in_two), (self.after_one, at_one, hit_one, in_one)):
            # Block by block, so that a table is written while it is in the cache.  The last id after a context stays.
            after[at.T.ravel()] = (ids << 2 | _NEXT.take((hit & 3) + (right << 2))).T.ravel()
        source = 2 - (in_one | in_two) - in_two
        size = self.right.shape[1]
        self.right += 32 * np.bincount((source * size + state).ravel(), minlength=3 * size).reshape(3, -1)
        if self.slots:
            n = ids.shape[1]
            self.old[:n] += 16 * old.sum(axis=0) - (self.old[:n] - 8 >> 2)
            self.other[:n] += 16 * (source == 2).sum(axis=0) - (self.other[:n] - 16 >> 2)
        self._share()


def _runs(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each id of some blocks (rows), where its run begins in the sorted history of the block, and its length.

    The history counts anew whenever it has doubled, from ``LEARNT`` ids on.
    """
    first, run = np.zeros(ids.shape, dtype=np.int64), np.zeros(ids.shape, dtype=np.int64)
    keys = np.sort(ids.astype(np.int64) << 16 | np.arange(ids.shape[1]), axis=1)
    length = 1 << (ids.shape[1] - 1).bit_length() - 1
    while length >= LEARNT:
        place, names = keys & 0xFFFF, keys >> 16
        past = place < length
        count = np.cumsum(past, axis=1, dtype=np.int32)
        new = np.ones((len(ids), keys.shape[1] + 1), dtype=bool)
        new[:, 1:-1] = names[:, 1:] != names[:, :-1]
        start = np.maximum.accumulate(np.where(new[:, :-1], count - past, 0), axis=1)
        end = np.minimum.accumulate(np.where(new[:, 1:], count, length)[:, ::-1], axis=1)[:, ::-1]
        asked = np.flatnonzero(~past)
        at = (place + np.arange(len(ids))[:, None] * ids.shape[1]).ravel()[asked]
        start = start.ravel()[asked]
        first.ravel()[at], run.ravel()[at] = start, end.ravel()[asked] - start
        keys = keys[past].reshape(len(ids), length)
        length >>= 1
    return first, run


def _predict(ids: np.ndarray, lengths: np.ndarray, table: _Table, starts: np.ndarray, shares: np.ndarray) -> None:
    """Fill in where the share of each id begins in the code range, and its size, for some blocks (rows of ids)."""
    first, run = (np.ascontiguousarray(a.T) for a in _runs(ids))
    before = np.zeros((ids.shape[1] + 2, len(ids)), dtype=np.int32)
    before[2:] = ids.T
    ids = before[2:]
    model = _Model(ids.shape[1], table.bits)
    for at in range(0, len(ids), LEARNT):
        some = slice(at, at + LEARNT)
        now = ids[some]
        if at & at - 1 == 0:
            model.slots = at
        model.predict(before[at + 1:at + 1 + LEARNT], before[at:at + LEARNT])
        in_two, in_one = model.two == now, model.one == now
        other = ~(in_two | in_one)
        old = other & (run[some] > 0)
        begin = np.where(in_two, 0, np.where(in_one, model.to_two, model.known + model.slot * first[some]))
        share = np.where(in_two, model.to_two, np.where(in_one, model.known - model.to_two, model.slot * run[some]))
        new = other & ~old
        base, names = model.new[new], now[new]
        low = (_ALL - base) * table.starts[names] >> table.bits
        begin[new], share[new] = base + low, ((_ALL - base) * table.starts[names + 1] >> table.bits) - low
        starts[some], shares[some] = begin, share
        model.learn(now, model.at_two, model.at_one, model.hit_two, model.hit_one, model.state, old)
    past = np.arange(len(ids))[:, None] >= lengths
    starts[past], shares[past] = 0, _ALL


def _encode(blocks: list[np.ndarray], table: _Table) -> list[bytes]:
    """Codes of blocks of numbers in the table, longest first."""
    lengths = np.array([len(b) for b in blocks])
    steps = -(-lengths[0] // LEARNT) * LEARNT
    starts, shares = (np.empty((steps + 2, len(blocks)), dtype=np.uint64) for _ in range(2))
    for at in range(0, len(blocks), PREDICTED_AT_ONCE):
        some = slice(at, at + PREDICTED_AT_ONCE)
        ids = np.ones((len(blocks[some]), steps), dtype=np.int64)
        for row, block in enumerate(blocks[some]):
            ids[row, :len(block)] = block
        _predict(ids, lengths[some], table, starts[:steps, some], shares[:steps, some])
    # The low end of each block's range has 62 bits and may carry one into the words before.
    low, width = np.zeros(len(blocks), np.uint64), np.full(len(blocks), 1 << 62, np.uint64)
    words, full = starts, np.ones((steps + 2, len(blocks)), bool)  # the words take the place of starts no longer needed
    kept = np.array([2**64 - 1, 2**30 - 1], dtype=np.uint64)
    for step in range(steps):
        part = width >> _PARTS
        low += part * starts[step]
        width = part * shares[step]
        np.less(width, _NARROW, out=full[step])
        np.right_shift(low, _30, out=words[step])
        shift = full[step] * _32
        low = (low & kept.take(full[step])) << shift
        width <<= shift
    words[steps], words[steps + 1] = low >> _30, (low & kept[1]) << np.uint64(2)
    sizes = full.sum(axis=0)
    out = words.T[full.T]
    while (carry := np.flatnonzero(out >> _32)).size:
        out[carry] &= np.uint64(2**32 - 1)
        out[carry - 1] += np.uint64(1)
    return [code.tobytes() for code in np.split(out.astype("<u4"), np.cumsum(sizes)[:-1])]


def _decode(blocks: list[bytes], lengths: np.ndarray, table: _Table) -> np.ndarray:
    words = max(len(b) for b in blocks) // 4 + 4
    data = np.zeros((len(blocks), words), dtype=np.uint64)
    for row, block in enumerate(blocks):
        data[row, :len(block) // 4] = np.frombuffer(block, dtype="<u4")
    code = data[:, 0] << _30 | data[:, 1] >> np.uint64(2)  # less the low end of the range
    data[:, :-2] = (data[:, 1:-1] & np.uint64(3)) << _30 | data[:, 2:] >> np.uint64(2)
    data, at = data.T.ravel(), np.arange(len(blocks))  # blocks side by side, as they are read at about the same pace
    ends = at + (words - 1) * len(blocks)
    width = np.full(len(blocks), 1 << 62, np.uint64)
    steps = -(-lengths[0] // LEARNT) * LEARNT
    ids = np.zeros((steps + 2, len(blocks)), dtype=np.int32)  # after two ids that stand before all blocks
    model = _Model(len(blocks), table.bits)
    history, last_name = np.zeros(0, dtype=np.int64), len(table.names) - 1
    for begin in range(0, steps, LEARNT):
        n = int(np.searchsorted(-lengths, -begin))
        code, width, at, ends = code[:n], width[:n], at[:n], ends[:n]
        if begin and begin & begin - 1 == 0:  # the history counts anew whenever it has doubled
            model.slots = begin
            history = _history(ids[2:begin + 2, :n])
        shift = np.arange(n) * begin if not model.slots else np.arange(n) * model.slots
        seen, olds = [], np.zeros((LEARNT, n), dtype=bool)
        for step in range(begin, begin + LEARNT):
            model.predict(ids[step + 1, :n], ids[step, :n])
            part = width >> _PARTS
            v = np.minimum((code // part).view(np.int64), _ALL - 1)
            in_two, other = v < model.to_two, v >= model.known
            now = model.one + (model.two - model.one) * in_two
            start = model.to_two * ~in_two
            share = np.abs(model.known * ~in_two - model.to_two)
            unseen = v >= model.new
            old, new = (other ^ unseen).nonzero()[0], unseen.nonzero()[0]
            if len(old):
                slot, known = model.slot.take(old), model.known.take(old)
                found = history.take(shift.take(old) + _divided(v.take(old) - known, slot))
                now[old] = found >> 32
                start[old] = known + slot * (found & 0xFFFF)
                share[old] = slot * (found >> 16 & 0xFFFF)
                olds[step - begin, old] = True
            if len(new):
                base = model.new.take(new)
                rest = _ALL - base
                names = np.minimum(table.numbers(_divided((v.take(new) - base + 1 << table.bits) - 1, rest)), last_name)
                low = rest * table.starts.take(names) >> table.bits
                now[new], start[new] = names, base + low
                share[new] = (rest * table.starts.take(names + 1) >> table.bits) - low
            code = code - part * start.view(np.uint64)
            width = part * share.view(np.uint64)
            full = width < _NARROW
            by = full * _32
            code = code << by | data.take(at) * full
            width <<= by
            at = np.minimum(at + full * len(blocks), ends)
            ids[step + 2, :n] = now
            seen.append((model.at_two, model.at_one, model.hit_two, model.hit_one, model.state))
        model.learn(ids[begin + 2:begin + 2 + LEARNT, :n], *map(np.array, zip(*seen)), olds)
    return ids[2:].T


def _history(ids: np.ndarray) -> np.ndarray:
    """The sorted ids of each block (column), each with the length of its run and where that begins."""
    ids = np.sort(ids.T, axis=1).astype(np.int64)
    n, length = ids.shape
    new = np.ones((n, length + 1), dtype=bool)
    new[:, 1:-1] = ids[:, 1:] != ids[:, :-1]
    borders = np.flatnonzero(new[:, :-1])
    runs = np.diff(borders, append=n * length)
    return ids.ravel() << 32 | np.repeat(runs << 16 | borders % length, runs)


def _sides(lengths: np.ndarray) -> list[np.ndarray]:
    """Blocks to code side by side.  Longer ones come first, so that those still open are always the first ones."""
    order = np.argsort(-lengths, kind="stable")
    order = order[lengths[order] > 0]
    return np.split(order, np.arange(BLOCKS_AT_ONCE, len(order), BLOCKS_AT_ONCE)) if len(order) else []


def encode_blocks(blocks: list[np.ndarray]) -> tuple[bytes, list[bytes]]:
    """A frequency table, and each block of ids (below 2 ** 31) as bytes: number of ids, their CRC-32, and the code.

    A block may have up to 2 ** 15 ids.  All together may have up to 2 ** 21 different ones.
    """
    joined = np.concatenate([np.zeros(0, dtype=np.int64), *blocks])
    lengths = np.array([len(b) for b in blocks], dtype=np.int64)
    if joined.max(initial=0) < 1 << 21:
        counts = np.bincount(joined)
        names = np.flatnonzero(counts)
        counts = counts[names]
    else:
        names, counts = np.unique(joined, return_counts=True)
    if len(names) > 1 << 21 or lengths.max(initial=0) > 1 << 15:
        raise ValueError("too many ids to code together")
    packed = _Table.pack(names, counts)
    table = _Table(packed)
    numbers = np.empty(len(names), dtype=np.int64)
    numbers[np.searchsorted(names, table.names[1:])] = np.arange(1, len(names) + 1)
    if len(names) and names[-1] < 1 << 21:
        by_name = np.zeros(names[-1] + 1, dtype=np.int64)
        by_name[names] = numbers
        joined = by_name[joined]
    else:
        joined = numbers[np.searchsorted(names, joined)]
    numbered = np.split(joined, np.cumsum(lengths)[:-1])
    codes = [b""] * len(blocks)
    for order in _sides(lengths):
        for i, code in zip(order, _encode([numbered[i] for i in order], table)):
            codes[i] = code
    heads = [np.array([len(b), zlib.crc32(b.astype("<u4").tobytes())], dtype="<u4").tobytes() for b in blocks]
    return packed, [head + code for head, code in zip(heads, codes)]


def decode_blocks(table: bytes, coded: list[bytes]) -> list[np.ndarray]:
    """The ids of some blocks coded with a table.  Raises ValueError where they do not have the block's checksum."""
    out: list[np.ndarray] = [np.zeros(0, dtype="<u4")] * len(coded)
    shares = _Table(table)
    heads = np.array([np.frombuffer(b[:HEADER], dtype="<u4") for b in coded], dtype=np.int64).reshape(-1, 2)
    names = shares.names.astype("<u4")
    for order in _sides(heads[:, 0]):
        numbers = _decode([coded[i][HEADER:] for i in order], heads[order, 0], shares)
        for row, i in enumerate(order):
            out[i] = names[numbers[row, :heads[i, 0]]]
    for i, ids in enumerate(out):
        if zlib.crc32(ids.tobytes()) != heads[i, 1]:
            raise ValueError(f"block {i} is damaged")
    return out
