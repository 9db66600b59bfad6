"""Judging URLs by many wildcard rules at once.

All patterns are packed into one bit vector of as many 64-bit words as they
need: a start bit per pattern, then one bit per literal byte. Reading a byte
shifts every pattern one step where the byte fits (Shift-And), and bits before
a ``*`` may also stay where they are. One pass over a URL so decides all
patterns, whatever their number; a whole batch of URLs is stepped together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeroom.llm.batches import ASCII_LOWER, map_batches, utf8_values

# Stands between host and path; this byte never occurs in UTF-8 text.
_BORDER = b"\xff"


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host with all its subdomains, on paths that begin with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


SITE_RULES = (
    UrlRule("com", "/", "allow"),
    UrlRule("example.com", "/en/", "block"),
    UrlRule("www.example.com", "/en/", "allow"),
    UrlRule("net", "/es/", "block"),
    UrlRule("net", "/fr/", "block"),
)

# Host and path globs of pages that carry no prose; they judge URLs without a site rule.
BLOCKED_GLOBS = (
    "*spam*/*", "*casino*/*", "ads.*/*", "*.ads.*/*", "*/login*", "*/signin*", "*/wp-admin/*", "*/cart/*", "*/checkout/*",
    "*/search/*", "*/tag/*", "*.jpg", "*.jpeg", "*.png", "*.gif", "*.css", "*.js", "*.zip", "*.exe", "*.mp4", "*.xml",
)


class WildcardAutomaton:
    """Matches byte globs, where ``*`` stands for any bytes, against many texts at once."""

    def __init__(self, patterns: list[bytes]) -> None:
        start = stay = position = 0
        fits = [0] * 256
        ends = []
        for pattern in patterns:
            start |= 1 << position
            for byte in pattern:
                if byte == ord("*"):
                    stay |= 1 << position
                else:
                    position += 1
                    fits[byte] |= 1 << position
            ends.append(position)
            position += 1
        self._words = max(1, -(-position // 64))
        self._start, self._stay = self._packed(start), self._packed(stay)
        self._fits = np.stack([self._packed(mask) for mask in fits])
        self._ends = ends

    def _packed(self, mask: int) -> np.ndarray:
        return np.frombuffer(mask.to_bytes(8 * self._words, "little"), dtype="<u8")

    def matches(self, texts: list[bytes]) -> np.ndarray:
        """A row per text and a column per pattern: does it match the whole text?"""
        lengths = np.array([len(t) for t in texts], dtype=np.int64)
        order = np.argsort(-lengths, kind="stable")
        data = np.frombuffer(b"".join(texts), dtype=np.uint8)
        begins = (np.cumsum(lengths) - lengths)[order]
        # How many texts still have a byte at each step; the longest come first.
        reading = len(texts) - np.cumsum(np.bincount(lengths, minlength=1))
        states = np.tile(self._start, (len(texts), 1))
        for step, active in enumerate(reading[: int(lengths.max(initial=0))].tolist()):
            now = states[:active]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            states[:active] = moved & self._fits[data[begins[:active] + step]] | now & self._stay
        found = np.empty((len(texts), len(self._ends)), dtype=bool)
        for column, end in enumerate(self._ends):
            found[order, column] = (states[:, end // 64] >> np.uint64(end % 64) & np.uint64(1)).astype(bool)
        return found


def host_and_path(url: bytes) -> tuple[bytes, bytes]:
    """The lower-cased host and the path of ``url``; both empty without ``://``.

    The host ends at the first ``/``, ``?`` or ``#`` and the path at the first
    ``?`` or ``#``.
    """
    _, found, rest = url.partition(b"://")
    rest = rest.partition(b"?")[0].partition(b"#")[0] if found else b""
    host, slash, path = rest.partition(b"/")
    return host.translate(ASCII_LOWER), slash + path


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
               rules: tuple[UrlRule, ...] = SITE_RULES, blocked: tuple[str, ...] = BLOCKED_GLOBS) -> DataFrame:
    """The verdict on every URL.

    Returns ``page_id``, ``host``, ``path``, the name of the longest ``rule``
    that fits (null without one) and ``verdict``: that rule's, or else
    ``block`` if a glob of ``blocked`` fits and ``allow`` if none does. A null
    URL counts as empty. Of rules with equally long names the first wins.
    """
    ranked = sorted(rules, key=lambda rule: -len(rule.name))
    patterns = [prefix + rule.host.encode() + _BORDER + rule.path.encode() + b"*" for rule in ranked for prefix in (b"", b"*.")]
    # The first slash of a glob is where the path begins.
    patterns += [glob.encode().replace(b"/", _BORDER + b"/", 1) for glob in blocked]

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        parts = [host_and_path(url) for url in utf8_values(batch.column(1))]
        found = WildcardAutomaton(patterns).matches([host + _BORDER + path for host, path in parts])
        fits = found[:, : 2 * len(ranked)].reshape(len(parts), len(ranked), 2).any(axis=2)
        choice = np.where(fits.any(axis=1), fits.argmax(axis=1) if ranked else 0, -1).tolist()
        default = np.where(found[:, 2 * len(ranked):].any(axis=1), "block", "allow").tolist()
        columns = [
            pa.array([host.decode() for host, _ in parts]), pa.array([path.decode() for _, path in parts]),
            pa.array([ranked[c].name if c >= 0 else None for c in choice], pa.string()),
            pa.array([ranked[c].verdict if c >= 0 else other for c, other in zip(choice, default, strict=True)]),
        ]
        return pa.RecordBatch.from_arrays([batch.column(0), *columns], ["page_id", "host", "path", "rule", "verdict"])

    slim = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"))
    return map_batches(slim, run, "page_id long, host string, path string, rule string, verdict string")
