"""URL rules as one bit-parallel wildcard automaton.

All rules are glob patterns over ``.host/path``; ``*`` stands for any run of
characters without a slash, a rule's end matches any rest. Their positions are
packed into 64-bit words; one shift and one mask a character move every pattern
at once, and numpy does so for all URLs of a batch together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, from a path prefix on."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


class WildcardAutomaton:
    """Finds for each string which patterns match a prefix of it.

    A pattern is matched from the string's first character; ``*`` matches any
    run of bytes other than ``/``, also none."""

    def __init__(self, patterns: list[str]):
        # Position k of a pattern is reached when its first k plain characters have matched.
        plain = [p.replace("*", "").encode() for p in patterns]
        starts = np.cumsum([0, *(len(p) + 1 for p in plain)])
        self.words = int(starts[-1]) // 64 + 1
        self.masks = np.zeros((256, self.words), np.uint64)
        self.first, self.stay = np.zeros((2, self.words), np.uint64)
        self.last = [self._bit(starts[k] + len(p)) for k, p in enumerate(plain)]
        for k, pattern in enumerate(patterns):
            at = int(starts[k])
            self._set(self.first, at)
            for byte in pattern.encode():
                if byte == ord("*"):
                    self._set(self.stay, at)
                else:
                    at += 1
                    self._set(self.masks[byte], at)

    @staticmethod
    def _bit(at: int) -> tuple[int, np.uint64]:
        return int(at) // 64, np.uint64(1 << int(at) % 64)

    def _set(self, words: np.ndarray, at: int) -> None:
        word, bit = self._bit(at)
        words[word] |= bit

    def match(self, strings: list[bytes]) -> np.ndarray:
        """A row of booleans for each string, one for each pattern."""
        order = np.argsort([-len(s) for s in strings], kind="stable")
        sizes = np.array([len(strings[i]) for i in order])
        data = np.frombuffer(b"".join(strings[i] for i in order), np.uint8)
        begins = np.cumsum(sizes) - sizes
        state = np.tile(self.first, (len(strings), 1))
        seen = np.zeros_like(state)
        for at in range(int(sizes[0]) if len(sizes) else 0):
            live = int(np.searchsorted(-sizes, -at))  # strings with a character here
            byte, old = data[begins[:live] + at], state[:live]
            moved = old << np.uint64(1)
            moved[:, 1:] |= old[:, :-1] >> np.uint64(63)
            moved &= self.masks[byte]
            moved |= np.where((byte != ord("/"))[:, None], old & self.stay, np.uint64(0))
            state[:live] = moved
            seen[:live] |= moved
            if not moved.any():
                break
        out = np.empty((len(strings), len(self.last)), bool)
        out[order] = np.stack([seen[:, w] & b != 0 for w, b in self.last], 1) if self.last else False
        return out


def judge_urls(pages: DataFrame, rules: list[Rule], default: str = "allow") -> DataFrame:
    """Host, path, deciding rule and verdict of every row of ``pages`` (page_id, url).

    The host lies between the first ``://`` and the next ``/``, ``?`` or ``#``,
    with A-Z in lower case; the path follows up to ``?`` or ``#``. Both are empty
    for a null url or one without ``://``. Of the rules that fit, the longest
    decides (of equally long ones, the first given); without one, ``rule`` is
    null and ``default`` the verdict. Other columns are ignored."""
    ranked = sorted(rules, key=lambda r: -len(r.name))

    def judge(batches):
        automaton = WildcardAutomaton([f"*.{r.host}{r.path}" for r in ranked])
        names = pa.array([r.name for r in ranked] + [None], pa.string())
        verdicts = pa.array([r.verdict for r in ranked] + [default], pa.string())
        for batch in batches:
            urls = [f".{h}{p}".encode() for h, p in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)]
            fits = np.concatenate([automaton.match(urls), np.ones((len(urls), 1), bool)], 1)
            which = pa.array(fits.argmax(1))
            yield pa.RecordBatch.from_arrays([*batch.columns, names.take(which), verdicts.take(which)],
                                             names=["page_id", "host", "path", "rule", "verdict"])

    url = F.coalesce(F.col("url"), F.lit(""))
    rest = F.when(F.contains(url, F.lit("://")), F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return (pages.select("page_id", host.alias("host"), path.alias("path"))
                 .mapInArrow(judge, "page_id long, host string, path string, rule string, verdict string"))
