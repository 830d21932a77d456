"""A vocabulary as a minimal acyclic transducer: it accepts the terms it was built from and gives each its place in their order."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np


class Transducer:
    """States and labelled transitions as arrays. On a transition stands how many terms come before those behind it,
    so the sum along a term's path is its ordinal."""

    def __init__(self, keys: np.ndarray, targets: np.ndarray, before: np.ndarray, final: np.ndarray):
        self.keys = keys  #: state * 256 + byte, ascending
        self.targets, self.before, self.final = targets, before, final

    @classmethod
    def build(cls, terms: Iterable[bytes]) -> Transducer:
        """From distinct terms in ascending order. States that accept the same endings are one, so endings are shared as beginnings are."""
        known: dict[tuple, int] = {}
        sizes: list[int] = []
        keys, targets, before, final = [], [], [], []

        def state_of(node: list) -> int:
            """The state for a finished node: [accepts, byte, state, byte, state, ...]."""
            signature = tuple(node)
            found = known.get(signature)
            if found is None:
                found = known[signature] = len(sizes)
                total = int(node[0])
                for byte, target in zip(node[1::2], node[2::2]):
                    keys.append(found << 8 | byte)
                    targets.append(target)
                    before.append(total)
                    total += sizes[target]
                sizes.append(total)
                final.append(node[0])
            return found

        path, last = [[False]], b""
        for term in terms:
            shared = 0
            for a, b in zip(last, term):
                if a != b:
                    break
                shared += 1
            for depth in range(len(last), shared, -1):
                node = path.pop()
                path[-1] += [last[depth - 1], state_of(node)]
            path += [[False] for _ in range(shared, len(term))]
            path[-1][0] = True
            last = term
        for depth in range(len(last), 0, -1):
            node = path.pop()
            path[-1] += [last[depth - 1], state_of(node)]
        state_of(path[0])
        return cls(np.array(keys, np.int64), np.array(targets, np.int32), np.array(before, np.int32), np.array(final, bool))

    def ordinals(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The ordinal of each term (bytes of ``data`` from start to end), -1 for others. All terms advance together."""
        out = np.full(len(starts), -1, np.int64)
        terms, at = np.arange(len(starts)), starts
        state, sums = np.full(len(starts), len(self.final) - 1, np.int64), np.zeros(len(starts), np.int64)
        while len(terms):
            over = at == ends[terms]
            accepted = over & self.final[state]
            out[terms[accepted]] = sums[accepted]
            terms, at, state, sums = terms[~over], at[~over], state[~over], sums[~over]
            if not len(self.keys) or not len(terms):
                break
            key = state << 8 | data[at]
            place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            on = self.keys[place] == key
            place, terms = place[on], terms[on]
            at, state, sums = at[on] + 1, self.targets[place].astype(np.int64), sums[on] + self.before[place]
        return out

    def spell(self, ordinal: int) -> bytes:
        """The term with this ordinal."""
        state, out = len(self.final) - 1, bytearray()
        while ordinal or not self.final[state]:
            low, high = np.searchsorted(self.keys, [state << 8, (state + 1) << 8])
            place = low + int(np.searchsorted(self.before[low:high], ordinal, "right")) - 1
            out.append(int(self.keys[place]) & 255)
            ordinal -= int(self.before[place])
            state = int(self.targets[place])
        return bytes(out)
