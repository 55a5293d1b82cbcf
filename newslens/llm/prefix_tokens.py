"""Token counts of every prefix of a piece of text, each filled from shorter ones.

Byte-pair merges leave the tokens before the last one as they would be without it.
So the tokens of a prefix are those of a shorter prefix and one more token, and that
token is the only one which ends the prefix and stays apart from the token before it.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

#: Pairs of tokens a worker remembers before it starts anew; this bounds memory only.
REMEMBERED_PAIRS = 1_000_000


class PrefixTokens:
    """Prefix counts under the merges of a byte-pair ``tokenizers`` definition.

    Pieces are written in the vocabulary's letters, one for each byte.
    """

    def __init__(self, definition: str):
        model = json.loads(definition)["model"]
        self.end = model.get("end_of_word_suffix") or ""
        self.rank = {tuple(m.split(" ") if isinstance(m, str) else m): i for i, m in enumerate(model["merges"])}
        self.inner = {t for t in model["vocab"] if not self.end or not t.endswith(self.end)}
        self.final = {t.removesuffix(self.end) for t in model["vocab"] if t.endswith(self.end)}
        self.longest = max(map(len, self.inner | self.final))
        self.apart: dict[tuple[str, str, bool], bool] = {}

    def _stays(self, before: str, token: str, final: bool) -> bool:
        """Whether merging the letters of both tokens gives these two tokens again."""
        key = (before, token, final)
        known = self.apart.get(key)
        if known is None:
            if len(self.apart) > REMEMBERED_PAIRS:
                self.apart.clear()
            end = self.end if final else ""
            parts = [*before, *token[:-1], token[-1] + end]
            while len(parts) > 1:
                ranks = [self.rank.get(pair, len(self.rank)) for pair in zip(parts, parts[1:], strict=False)]
                first = min(ranks)
                if first == len(self.rank):
                    break
                at = ranks.index(first)
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            known = self.apart[key] = parts == ([before, token + end] if before else [token + end])
        return known

    def _last(self, piece: str, n: int, last: list[str], final: bool) -> int:
        """Where the last token of the first ``n`` letters starts; ``last`` holds those of shorter prefixes."""
        tokens = self.final if final else self.inner
        for start in range(max(0, n - self.longest), n):
            token = piece[start:n]
            if token in tokens and self._stays(last[start], token, final):
                return start
        raise ValueError(f"the vocabulary can't spell {piece[:n][-self.longest:]!r}")

    def totals(self, pieces: Iterable[str]) -> Iterator[tuple[str, int]]:
        """Each different piece and its tokens. In sorted order, a piece goes on from the prefix it shares with the one before."""
        last, count, before = [""], [0], ""
        for piece in sorted(set(pieces)):
            shared, most = 0, min(len(last), len(piece)) - 1
            while shared < most and piece[shared] == before[shared]:
                shared += 1
            del last[shared + 1 :], count[shared + 1 :]
            self._extend(piece, len(piece) - 1, last, count)
            yield piece, count[self._last(piece, len(piece), last, True)] + 1
            before = piece

    def prefixes(self, piece: str) -> list[int]:
        """Tokens of the first 1, 2, ... letters, each taken as a whole piece."""
        last, count = [""], [0]
        self._extend(piece, len(piece) - 1, last, count)
        return [count[self._last(piece, n, last, True)] + 1 for n in range(1, len(piece) + 1)]

    def _extend(self, piece: str, size: int, last: list[str], count: list[int]) -> None:
        for n in range(len(last), size + 1):
            start = self._last(piece, n, last, False)
            last.append(piece[start:n])
            count.append(count[start] + 1)
