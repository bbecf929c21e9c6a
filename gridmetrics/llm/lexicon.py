"""A byte-pair vocabulary compiled for tokenizing: merge rules and a word automaton.

Frequent words are compiled into a minimal acyclic automaton: words share their
beginnings and, as equal states are merged, their endings.  Each transition says how
many words sort before it, so the sum along a word's path is the word's number, which
points to its token ids.  All tables lie in one file that workers map into memory.
Words that the automaton lacks are merged exactly, rule by rule.
"""

from __future__ import annotations

import heapq
import json
from functools import lru_cache

import numpy as np

NONE = np.int64(1 << 40)
LONG_WORD = 96


def byte_of_character() -> dict[str, int]:
    """The printable characters by which byte-level vocabularies write bytes.

    Printable Latin-1 bytes stand for themselves, the others, in order, for U+0100 and on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


def automaton(words: list[bytes]) -> dict[str, np.ndarray]:
    """Transitions (state * 256 + byte, in order), their targets and skips, and final states.

    words must be sorted and distinct.  States are merged from the end of the last word
    added as soon as no later word can change them."""
    known: dict[tuple, int] = {}
    states: list[tuple[bool, tuple]] = []
    count: list[int] = []

    def settle(final: bool, edges: list[tuple[int, int]]) -> int:
        key = (final, tuple(edges))
        if key not in known:
            known[key] = len(states)
            states.append(key)
            count.append(final + sum(count[target] for _, target in edges))
        return known[key]

    path: list[list] = [[False, []]]  # open states along the last word: final, edges
    last = b""
    for word in [*words, b""]:
        common = 0
        while common < min(len(word), len(last)) and word[common] == last[common]:
            common += 1
        while len(path) > common + 1:
            final, edges = path.pop()
            path[-1][1].append((last[len(path) - 1], settle(final, edges)))
        path += [[False, []] for _ in word[common:]]
        path[-1][0] |= bool(word)
        last = word
    root = settle(path[0][0], path[0][1])
    keys, targets, skips = [], [], []
    for state, (final, edges) in enumerate(states):
        before = int(final)
        for byte, target in edges:
            keys.append(state * 256 + byte)
            targets.append(target)
            skips.append(before)
            before += count[target]
    return {
        "edges": np.array(keys, np.int64), "targets": np.array(targets, np.int64), "skips": np.array(skips, np.int64),
        "finals": np.array([f for f, _ in states], np.int64), "root": np.array([root], np.int64)}


class Lexicon:
    """The tables of one vocabulary, in memory or mapped from a file."""

    def __init__(self, tables: dict[str, np.ndarray], special: dict[str, int]) -> None:
        self.__dict__.update(tables)
        self.special = special
        left, right = self.pairs >> 32, self.pairs & 0xFFFFFFFF
        small = np.isin(left, self.byte_id) & np.isin(right, self.byte_id)
        self.byte_pairs = np.full((256, 256), NONE)
        self.byte_pairs[self.byte_of[left[small]], self.byte_of[right[small]]] = self.ranks[small]

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of merging each pair of tokens; NONE where no rule does."""
        key = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.ranks[at], NONE)

    def _merge_matrix(self, symbols: np.ndarray) -> np.ndarray:
        """Merge words of one length, a row each: the lowest rank first, of equals the leftmost.
        Merged-away places hold -1."""
        n, width = symbols.shape
        out = symbols.copy()
        if width < 2:
            return out
        rows, after = np.arange(n), np.tile(np.arange(1, width + 1), (n, 1))
        before = np.tile(np.arange(-1, width - 1), (n, 1))
        ranks = np.full((n, width), NONE)
        ranks[:, :-1] = self.byte_pairs[self.byte_of[symbols[:, :-1]], self.byte_of[symbols[:, 1:]]]
        work = symbols.copy()
        while len(rows):
            at = ranks.argmin(axis=1)
            i = np.arange(len(rows))
            best = ranks[i, at]
            live = best < NONE
            if not live.all():
                out[rows[~live]] = work[~live]
                rows, work, ranks, after, before, at, best = (x[live] for x in (rows, work, ranks, after, before, at, best))
                i = np.arange(len(rows))
                if not len(rows):
                    break
            gone = after[i, at]
            work[i, at], work[i, gone] = self.merged[best], -1
            ranks[i, gone] = NONE
            following = after[i, gone]
            after[i, at] = following
            has = following < width
            before[i[has], following[has]] = at[has]
            ranks[i, at] = NONE
            ranks[i[has], at[has]] = self.rank(work[i[has], at[has]], work[i[has], following[has]])
            previous = before[i, at]
            has = previous >= 0
            ranks[i[has], previous[has]] = self.rank(work[i[has], previous[has]], work[i[has], at[has]])
        return out

    def _merge_long(self, word: bytes) -> list[int]:
        """The same merges for one long word, with a queue of its pairs."""
        symbols = self.byte_id[np.frombuffer(word, np.uint8)].tolist()
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        ranks = self.rank(np.array(symbols[:-1]), np.array(symbols[1:])).tolist()
        queue = [(r, i) for i, r in enumerate(ranks) if r < NONE]
        heapq.heapify(queue)
        ranks.append(int(NONE))
        while queue:
            rank, i = heapq.heappop(queue)
            if ranks[i] != rank:
                continue
            gone = after[i]
            symbols[i], symbols[gone], ranks[gone] = int(self.merged[rank]), -1, int(NONE)
            after[i] = after[gone]
            if after[i] < len(symbols):
                before[after[i]] = i
            for a in (before[i], i):
                if a >= 0:
                    b = after[a]
                    ranks[a] = self._rank_of(symbols[a], symbols[b]) if b < len(symbols) else int(NONE)
                    if ranks[a] < NONE:
                        heapq.heappush(queue, (ranks[a], a))
        return [s for s in symbols if s >= 0]

    def _rank_of(self, left: int, right: int) -> int:
        key = (left << 32) | right
        at = int(np.searchsorted(self.pairs, key))
        return int(self.ranks[at]) if at < len(self.pairs) and self.pairs[at] == key else int(NONE)

    def merge(self, words: list[bytes]) -> list[list[int]]:
        """Token ids of every word by the merge rules alone."""
        found: list = [[] for _ in words]
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        for width in np.unique(lengths):
            group = np.flatnonzero(lengths == width)
            if width > LONG_WORD:
                for i in group:
                    found[i] = self._merge_long(words[i])
            elif width:
                data = np.frombuffer(b"".join([words[i] for i in group]), np.uint8).reshape(-1, width)
                for i, row in zip(group.tolist(), self._merge_matrix(self.byte_id[data]).tolist()):
                    found[i] = [s for s in row if s >= 0]
        return found

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """Each word's number in the automaton, -1 for words it lacks; all words advance together."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        starts = np.cumsum(lengths) - lengths
        state, number = np.full(len(words), self.root[0]), np.zeros(len(words), np.int64)
        active, step = np.arange(len(words)), 0
        while len(active):
            ended = lengths[active] == step
            over = active[ended]
            number[over[self.finals[state[over]] == 0]] = -1
            active = active[~ended]
            key = state[active] * 256 + data[starts[active] + step]
            at = np.minimum(np.searchsorted(self.edges, key), len(self.edges) - 1)
            hit = self.edges[at] == key
            number[active[~hit]] = -1
            active, at, step = active[hit], at[hit], step + 1
            state[active] = self.targets[at]
            number[active] += self.skips[at]
        return number

    def encode(self, words: list[bytes]) -> list[list[int]]:
        """Token ids of every word: from the automaton, or merged."""
        numbers = self.numbers(words)
        unseen = np.flatnonzero(numbers < 0)
        bounds = self.word_bounds
        found = [self.word_ids[bounds[i]:bounds[i + 1]].tolist() if i >= 0 else [] for i in numbers.tolist()]
        for i, ids in zip(unseen.tolist(), self.merge([words[i] for i in unseen])):
            found[i] = ids
        return found


def compile_lexicon(vocabulary_file: str, frequent_words: tuple[str, ...] = ()) -> tuple[dict[str, np.ndarray], dict[str, int]]:
    """Tables of a byte-level BPE vocabulary (a tokenizers JSON file).

    The automaton holds the vocabulary's own entries, the frequent strings of the text it
    was made from, and any frequent_words given."""
    with open(vocabulary_file, encoding="utf-8") as file:
        spec = json.load(file)
    byte_of = byte_of_character()
    vocabulary = spec["model"]["vocab"]
    entries = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items()}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
    pairs = np.array([(vocabulary[a] << 32) | vocabulary[b] for a, b in merges], np.int64)
    order = np.argsort(pairs)
    byte_id = np.array([entries[bytes([b])] for b in range(256)], np.int64)
    byte_of_id = np.zeros(max(vocabulary.values()) + 1, np.int64)
    byte_of_id[byte_id] = np.arange(256)
    texts = {i: w for w, i in entries.items()} | {i: t.encode() for t, i in special.items()}
    pieces = [texts.get(i, b"") for i in range(max(texts) + 1)]
    tables = {
        "pairs": pairs[order], "ranks": order.astype(np.int64), "merged": np.array([vocabulary[a + b] for a, b in merges], np.int64),
        "byte_id": byte_id, "byte_of": byte_of_id,
        "piece_bytes": np.frombuffer(b"".join(pieces), np.uint8), "piece_bounds": np.concatenate([[0], np.cumsum([len(p) for p in pieces])]),
        "word_bounds": np.zeros(1, np.int64), "word_ids": np.zeros(0, np.int64)}
    words = sorted({*entries, *(w.encode() for w in frequent_words)} - {b""})
    ids = Lexicon(tables, special).merge(words)
    tables |= automaton(words)
    tables |= {"word_bounds": np.concatenate([[0], np.cumsum([len(i) for i in ids])]), "word_ids": np.array([x for i in ids for x in i], np.int64)}
    return tables, special


def save_lexicon(path: str, tables: dict[str, np.ndarray], special: dict[str, int]) -> None:
    """Write all tables to one file: a line that describes them, then their bytes, aligned."""
    layout, at = {}, 0
    for name, table in tables.items():
        layout[name] = (table.dtype.str, len(table), at)
        at += -(-table.nbytes // 64) * 64
    head = json.dumps({"tables": layout, "special": special}).encode() + b"\n"
    with open(path, "wb") as file:
        file.write(head + b" " * (-len(head) % 64))
        for table in tables.values():
            file.write(table.tobytes() + bytes(-table.nbytes % 64))


@lru_cache(maxsize=4)
def open_lexicon(path: str) -> Lexicon:
    """Map a saved lexicon into memory; the workers of one machine share its pages."""
    with open(path, "rb") as file:
        line = file.readline()
    head, start = json.loads(line), -(-len(line) // 64) * 64
    data = np.memmap(path, np.uint8, "r")
    return Lexicon({
        name: data[start + at:start + at + n * np.dtype(kind).itemsize].view(kind) for name, (kind, n, at) in head["tables"].items()
    }, head["special"])
