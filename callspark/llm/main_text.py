"""Main text of web pages by a linear-chain conditional random field over their blocks.

Each block of a page is main text or not. How likely that is depends on the elements
around it, on how it reads, and on its neighbours. The weights are fitted to labelled
pages; the likeliest labelling of a whole page is found by the Viterbi algorithm.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from callspark.llm.page_blocks import Block, split_page

STEPS = 150
RATE = 0.1
RIDGE = 1e-5
#: Features in fewer blocks of the labelled pages are left out.
LEAST_BLOCKS = 5


class MainTextModel(NamedTuple):
    weights: dict[str, float]  # in favour of main text
    bias: float
    steps: tuple[tuple[float, float], tuple[float, float]]  # from one label to the next

    def extract(self, html: str | None) -> str:
        """The page's main blocks, one a line."""
        blocks = split_page(html or "", frozenset(self.weights))
        return "\n".join(b.text for b, main in zip(blocks, self.labels(blocks)) if main)

    def labels(self, blocks: list[Block]) -> list[bool]:
        (oo, om), (mo, mm) = self.steps
        other, main, back = 0.0, 0.0, []
        for i, block in enumerate(blocks):
            own = self.bias + sum(self.weights.get(f, 0.0) for f in block.features)
            if i:
                back.append((main + mo > other + oo, main + mm > other + om))
                other, main = max(other + oo, main + mo), max(other + om, main + mm)
            main += own
        found = [main > other]
        for step in reversed(back):
            found.append(step[found[-1]])
        return found[::-1]


def fit_main_text(pages: Iterable[tuple[str, str]]) -> MainTextModel:
    """Fit the field to some labelled pages: their HTML and their main blocks, one a line."""
    split = [(split_page(html), set(text.split("\n"))) for html, text in pages]
    split = [(blocks, lines) for blocks, lines in split if blocks]
    counts: dict[str, int] = {}
    for blocks, _ in split:
        for block in blocks:
            for feature in block.features:
                counts[feature] = counts.get(feature, 0) + 1
    names = {f: i + 1 for i, f in enumerate(sorted(f for f, n in counts.items() if n >= LEAST_BLOCKS))}
    sizes = np.array([len(blocks) for blocks, _ in split])
    there = np.arange(sizes.max()) < sizes[:, None]
    x, y = np.zeros((sizes.sum(), len(names) + 1)), np.zeros(there.shape, int)
    x[:, 0] = 1
    for i, block in enumerate(block for blocks, _ in split for block in blocks):
        x[i, [names[f] for f in block.features if f in names]] = 1
    y[there] = [block.text in lines for blocks, lines in split for block in blocks]

    weights, steps = np.zeros(x.shape[1]), np.zeros((2, 2))
    seen_steps, own = np.zeros((2, 2)), np.zeros(there.shape)
    np.add.at(seen_steps, (y[:, :-1][there[:, 1:]], y[:, 1:][there[:, 1:]]), 1)
    moments = [np.zeros(len(weights) + 4) for _ in range(2)]
    for step in range(1, STEPS + 1):
        own[there] = x @ weights
        main, pairs = _expected(own, steps, there)
        slope = np.concatenate([(y - main)[there] @ x, (seen_steps - pairs).ravel()]) / len(x)
        slope -= RIDGE * np.concatenate([weights, steps.ravel()])
        for moment, decay, value in zip(moments, (0.9, 0.99), (slope, slope**2)):
            moment += (1 - decay) * (value - moment)
        change = RATE * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        weights, steps = weights + change[:-4], steps + change[-4:].reshape(2, 2)
    return MainTextModel({f: float(weights[i]) for f, i in names.items()}, float(weights[0]), tuple(map(tuple, steps.tolist())))


def _expected(own: np.ndarray, steps: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How likely each block is main text, and how many steps of each kind to expect."""
    pages, longest = own.shape
    scores = np.stack([np.zeros_like(own), own], 2)
    ahead, behind = np.zeros((longest, pages, 2)), np.zeros((longest, pages, 2))
    ahead[0] = scores[:, 0]
    for i in range(1, longest):
        ahead[i] = np.where(there[:, i, None], np.logaddexp.reduce(ahead[i - 1][:, :, None] + steps, 1) + scores[:, i], ahead[i - 1])
    for i in range(longest - 2, -1, -1):
        after = np.logaddexp.reduce(steps + (scores[:, i + 1] + behind[i + 1])[:, None, :], 2)
        behind[i] = np.where(there[:, i + 1, None], after, 0)
    total = np.logaddexp.reduce(ahead[-1], 1)
    main = np.exp(ahead + behind - total[:, None])[:, :, 1].T * there
    both = ahead[:-1][:, :, :, None] + steps + (scores.transpose(1, 0, 2)[1:] + behind[1:])[:, :, None, :]
    pairs = (np.exp(both - total[:, None, None]) * there.T[1:, :, None, None]).sum((0, 1))
    return main, pairs


def main_text(model: MainTextModel) -> Callable[[Column | str], Column]:
    """A column function from a page's HTML to its main text.

    Character references are decoded, white space inside a block becomes one space, and
    blocks are joined by line breaks. Null and empty pages, and those without main text,
    give an empty string.
    """

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([model.extract(page.as_py()) for page in pages], pa.string())

    return extract
