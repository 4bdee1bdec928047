"""Windows of a fixed length, grouped by the anchor that each one picks for itself.

Every window picks the smallest of its short-run hashes as its anchor (winnowing), so
equal windows pick equal anchors wherever they stand. Neighbouring windows mostly share
their anchor's place; such a group, a span, is compared as a whole first.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from runwarden.llm.hashing import inside_documents, runs_of, slices, window_minimum


@dataclass
class Spans:
    """A block's windows in spans: consecutive windows anchored at the same place."""

    starts: np.ndarray  # window starts, only those inside one document
    span: np.ndarray  # the span of each of them
    anchors: np.ndarray  # by span
    keys: np.ndarray  # by span: hash of all it covers
    documents: np.ndarray  # by span

    def windows_of(self, chosen: np.ndarray) -> np.ndarray:
        """Starts of the windows in the spans that ``chosen`` marks."""
        return self.starts[chosen[self.span]] if len(self.starts) else self.starts


def spans_of(codes: np.ndarray, first: np.ndarray, window: int, run: int, usable: np.ndarray,
             runs: np.ndarray | None = None) -> Spans:
    """``codes``: items' hashes; ``first``: documents' first items; ``usable``: by document."""
    runs = runs_of(codes, run) if runs is None else runs
    lowest = window_minimum(runs, window - run + 1)
    document = np.repeat(np.arange(len(first) - 1), np.diff(first))[: len(lowest)]
    inside = inside_documents(first, window)
    inside &= usable[document]
    new = np.ones(len(lowest), bool)
    # The anchor's place changes with its value, or when the window that began with it is left.
    new[1:] = (lowest[1:] != lowest[:-1]) | (runs[: len(lowest) - 1] == lowest[:-1]) | (document[1:] != document[:-1])
    starts = np.flatnonzero(inside)
    begins = np.flatnonzero(new[starts])
    span = np.cumsum(new[starts]) - 1
    opening = starts[begins]
    closing = starts[np.r_[begins[1:], len(starts)][: len(begins)] - 1] + window
    return Spans(starts, span, lowest[opening], slices(codes, opening, closing), document[opening])
