"""A recurrent labeller of page blocks in numpy: which blocks belong to the main text.

A bidirectional LSTM reads the blocks of a page in order. A block is described
by hashed tags, classes and ids on its path, hashed words, and a few numbers.
The whole page is context for each label, so a short paragraph counts as main
text among others and as a notice at the edge. The model is fitted on pages
made up here from many layouts.
"""

from __future__ import annotations

import zlib
from functools import lru_cache

import numpy as np

PATH_SIZE, WORD_SIZE, NUMBERS = 256, 64, 5
SIZE = PATH_SIZE + WORD_SIZE + NUMBERS
HIDDEN = 16
#: Blocks labelled at once, padding included; a single longer page is labelled alone.
PADDED = 8192


@lru_cache(maxsize=1 << 16)
def path_place(name: str) -> int:
    """Which of the numbers for a block's path stands for a tag, class or id."""
    return zlib.crc32(name.encode()) % PATH_SIZE


def block_vector(path: list[int], words: list[str], linked: float) -> np.ndarray:
    """``path`` has the places of the tags, classes and ids around a block; ``linked`` is the share of characters in links."""
    vector = np.zeros(SIZE, np.float32)
    vector[path] = 1
    for word in words:
        vector[PATH_SIZE + zlib.crc32(word.lower().encode()) % WORD_SIZE] += 1
    vector[PATH_SIZE : PATH_SIZE + WORD_SIZE] /= max(1, len(words))
    marks = sum(word[-1] in ".!?" for word in words)
    vector[-NUMBERS:] = np.log1p(len(words)) / 4, linked, marks / max(1, len(words)), float(words != [] and words[-1][-1] in ".!?:"), 1
    return vector


class Labeller:
    """Weights of both directions and of the output."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.weights = {}
        for way in "fb":
            self.weights[f"in_{way}"] = rng.normal(0, 0.1, (SIZE, 4 * HIDDEN))
            self.weights[f"own_{way}"] = rng.normal(0, 0.2, (HIDDEN, 4 * HIDDEN))
            self.weights[f"bias_{way}"] = np.repeat([0.0, 1.0, 0.0, 0.0], HIDDEN)
        self.weights["out"] = rng.normal(0, 0.2, 2 * HIDDEN)
        self.weights["bias"] = np.zeros(1)
        self.weights = {name: values.astype(np.float32) for name, values in self.weights.items()}

    def _read(self, blocks: np.ndarray, way: str) -> list[tuple]:
        """States of one direction over ``blocks`` (pages, steps, features)."""
        inputs = blocks @ self.weights[f"in_{way}"] + self.weights[f"bias_{way}"]
        state, cell, steps = np.zeros((len(blocks), HIDDEN), np.float32), np.zeros((len(blocks), HIDDEN), np.float32), []
        for at in range(blocks.shape[1]):
            gates = inputs[:, at] + state @ self.weights[f"own_{way}"]
            opened = 1 / (1 + np.exp(-gates[:, : 3 * HIDDEN]))
            new, before, last = np.tanh(gates[:, 3 * HIDDEN :]), cell, state
            cell = opened[:, HIDDEN : 2 * HIDDEN] * cell + opened[:, :HIDDEN] * new
            state = opened[:, 2 * HIDDEN :] * np.tanh(cell)
            steps.append((opened, new, before, cell, last, state))
        return steps

    @staticmethod
    def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pages of one length, which steps are real, and for each page its steps in reverse."""
        lengths = np.array([len(page) for page in pages])
        steps = np.arange(lengths.max())
        blocks = np.zeros((len(pages), len(steps), SIZE), np.float32)
        for row, page in enumerate(pages):
            blocks[row, : len(page)] = page
        real = steps < lengths[:, None]
        return blocks, real, np.where(real, lengths[:, None] - 1 - steps, steps)

    def _states(self, pages: list[np.ndarray]) -> tuple:
        blocks, real, back = self._padded(pages)
        rows = np.arange(len(pages))[:, None]
        turned = blocks[rows, back]
        forward, backward = self._read(blocks, "f"), self._read(turned, "b")
        both = np.concatenate((np.stack([s[-1] for s in forward], 1), np.stack([s[-1] for s in backward], 1)[rows, back]), axis=2)
        return both, real, back, blocks, turned, forward, backward

    def chances(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page the probability of every block to be main text."""
        out: list[np.ndarray] = [np.zeros(0)] * len(pages)
        order = sorted((n for n, page in enumerate(pages) if len(page)), key=lambda n: len(pages[n]))
        first = 0
        while first < len(order):
            # Pages are padded to the longest one, the last.
            last = first + 1
            while last < len(order) and (last + 1 - first) * len(pages[order[last]]) <= PADDED:
                last += 1
            some, first = order[first:last], last
            both = self._states([pages[n] for n in some])[0]
            chance = 1 / (1 + np.exp(-(both @ self.weights["out"] + self.weights["bias"])))
            for row, n in enumerate(some):
                out[n] = chance[row, : len(pages[n])]
        return out

    def _slopes(self, pages: list[np.ndarray], labels: list[np.ndarray]) -> dict[str, np.ndarray]:
        both, real, back, blocks, turned, forward, backward = self._states(pages)
        wanted = np.zeros(real.shape, np.float32)
        for row, label in enumerate(labels):
            wanted[row, : len(label)] = label
        miss = (1 / (1 + np.exp(-(both @ self.weights["out"] + self.weights["bias"]))) - wanted) * real / np.float32(real.sum())
        slopes = {"out": np.einsum("ij,ijk->k", miss, both), "bias": np.array([miss.sum()])}
        to_state = miss[:, :, None] * self.weights["out"]
        rows = np.arange(len(pages))[:, None]
        for way, steps, seen, wish in (("f", forward, blocks, to_state[:, :, :HIDDEN]), ("b", backward, turned, to_state[:, :, HIDDEN:][rows, back])):
            gates, state, cell = np.zeros((*real.shape, 4 * HIDDEN), np.float32), np.float32(0), np.float32(0)
            own = np.zeros_like(self.weights[f"own_{way}"])
            for at in range(len(steps) - 1, -1, -1):
                opened, new, before, now, last, _ = steps[at]
                write, keep, show = opened[:, :HIDDEN], opened[:, HIDDEN : 2 * HIDDEN], opened[:, 2 * HIDDEN :]
                state = state + wish[:, at]
                bent = np.tanh(now)
                cell = cell + state * show * (1 - bent**2)
                gate = np.concatenate((cell * new * write * (1 - write), cell * before * keep * (1 - keep), state * bent * show * (1 - show), cell * write * (1 - new**2)), 1)
                gates[:, at] = gate
                own += last.T @ gate
                state, cell = gate @ self.weights[f"own_{way}"].T, cell * keep
            flat = gates.reshape(-1, 4 * HIDDEN)
            slopes |= {f"in_{way}": seen.reshape(-1, SIZE).T @ flat, f"own_{way}": own, f"bias_{way}": flat.sum(0)}
        return slopes

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], passes: int = 5, rate: float = 0.02, batch: int = 32) -> Labeller:
        """Adam over pages of similar length."""
        step = 0
        mean, spread = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        rng, order = np.random.default_rng(11), np.argsort([len(page) for page in pages], kind="stable")
        groups = [order[n : n + batch] for n in range(0, len(order), batch)]
        for _ in range(passes):
            for n in rng.permutation(len(groups)):
                step += 1
                for name, slope in self._slopes([pages[k] for k in groups[n]], [labels[k] for k in groups[n]]).items():
                    mean[name] = 0.9 * mean[name] + 0.1 * slope
                    spread[name] = 0.99 * spread[name] + 0.01 * slope**2
                    self.weights[name] -= rate * (mean[name] / (1 - 0.9**step)) / (np.sqrt(spread[name] / (1 - 0.99**step)) + 1e-8)
        return self


#: Ways that pages name their parts: opening tags by role.
_MAIN = [
    "<article>", "<main>", "<article class=post>", "<div class=content>", "<div id=content>", "<div class='entry-content'>", "<div class=article>", "<div class='post-body'>",
    "<div id=main>", "<section class=story>", "<div class='article-body'>", "<div itemprop=articleBody>", "<div class=text>", "<div role=main>", "<td class=content>", "<div>",
]
_ASIDE = {
    "menu": ["<nav>", "<div class=menu>", "<ul class=nav>", "<div id=navigation>", "<div class=breadcrumbs>", "<div class=navbar>", "<div role=navigation>", "<div id=menu>"],
    "header": ["<header>", "<div id=header>", "<div class=header>", "<div class=masthead>", "<div class='site-header'>", "<div class=topbar>"],
    "footer": ["<footer>", "<div id=footer>", "<div class=footer>", "<div class='site-footer'>", "<div class=copyright>"],
    "sidebar": ["<aside>", "<div class=sidebar>", "<div id=sidebar>", "<div class=widget>", "<div class=related>", "<section class=recommended>", "<div class='more-stories'>"],
    "notice": ["<div class=notice>", "<div class='cookie-banner'>", "<div id=cookies>", "<div class=alert>", "<div class=consent>", "<div class=popup>", "<div class=modal>", "<div class=disclaimer>", "<p class=notice>"],
    "advert": ["<div class=ad>", "<div class=ads>", "<div class=advert>", "<div class=advertisement>", "<div class=sponsored>", "<div class=promo>", "<div class=banner>", "<div id=ad>", "<aside class=ad>", "<p class=ad>"],
    "form": ["<form>", "<form class=newsletter>", "<form id=search>", "<div class=subscribe>", "<form class=login>", "<div class=signup>"],
    "comments": ["<section class=comments>", "<div id=comments>", "<div class=comments>", "<ol class=commentlist>", "<div class=comment>", "<div class=replies>", "<div id=disqus>", "<div class=discussion>"],
    "share": ["<div class=share>", "<div class=social>", "<ul class=sharing>", "<div class=tags>", "<div class=meta>", "<div class=author>"],
}


_LETTERS = np.random.default_rng(2).choice(list("aaeeiioorrssttnnlldmuhcgéäñ"), (3000, 8))
#: Made-up words, some of which end a sentence.
_MADE_UP = ["".join(row[: 2 + n % 7]) + "." * (n % 7 == 6) for n, row in enumerate(_LETTERS)]


def made_up_page(rng: np.random.Generator) -> tuple[str, str]:
    """A page in a random layout, and its main text with blocks joined by empty lines."""

    def words(least: int, most: int) -> str:
        chosen = rng.integers(0, len(_MADE_UP), int(rng.integers(least, most + 1)))
        return " ".join([_MADE_UP[n] for n in chosen]) + "." * int(rng.random() < 0.7)

    def pick(options: list[str]) -> str:
        return options[rng.integers(len(options))]

    def closed(opening: str, inside: str) -> str:
        return f"{opening}{inside}</{opening[1:].split(' ')[0].rstrip('>')}>"

    def part(kind: str) -> str:
        listed = "".join(f"<li><a href=x>{words(1, 4)}</a></li>" for _ in range(rng.integers(2, 9)))
        told = "".join(closed(pick(["<p>", "<div>", "<p>"]), words(2, 40)) for _ in range(rng.integers(1, 5)))
        inside = {"menu": f"<ul>{listed}</ul>", "comments": told, "form": f"<label>{words(1, 5)}</label><button>{words(1, 2)}</button>"}.get(kind)
        return closed(pick(_ASIDE[kind]), inside or pick([words(1, 30), told, f"<ul>{listed}</ul>", f"<h3>{words(1, 5)}</h3>{told}", words(1, 12)]))

    main, blocks = [], []
    if rng.random() < 0.85:
        blocks.append(words(1, 12))
        main.append(f"<h1>{blocks[-1]}</h1>")
    for _ in range(int(rng.integers(1, 14))):
        if rng.random() < 0.12:
            main.append(part(pick(["advert", "share", "sidebar", "notice", "form"])))
        blocks.append(words(1, 6) if rng.random() < 0.3 else words(5, 90))
        main.append(closed(pick(["<p>"] * 9 + ["<h2>", "<li>", "<blockquote>", "<div>"]), blocks[-1]))
    around = [part(kind) for kind in ("menu", "header", "notice", "advert", "sidebar", "form", "share") if rng.random() < 0.4]
    after = [part(kind) for kind in ("share", "comments", "sidebar", "advert", "form", "notice", "footer") if rng.random() < 0.45]
    return f"<html><body>{''.join(around)}{closed(pick(_MAIN), ''.join(main))}{''.join(after)}</body></html>", "\n\n".join(blocks)


@lru_cache(maxsize=1)
def fitted_labeller(pages: int = 1200) -> Labeller:
    """The labeller fitted on made-up pages, the same in every session."""
    from invsync.llm.main_text import page_blocks

    rng = np.random.default_rng(17)
    vectors, labels = [], []
    for _ in range(pages):
        html, main = made_up_page(rng)
        found = page_blocks(html)
        known = set(main.split("\n\n"))
        vectors.append(np.stack([block_vector(*block) for _, *block in found]))
        labels.append(np.array([float(text in known) for text, *_ in found]))
    return Labeller().fit(vectors, labels)
