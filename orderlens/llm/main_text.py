"""The main text of web pages, chosen block by block by a recurrent network.

A page is read as its sequence of text blocks. Each block is described by the
tags, classes and ids around it, by its hashed words and by a few measures. Names and
words that training has not taught mean nothing to it. A
bidirectional LSTM reads the whole sequence and says for every block whether it
belongs to the article, so a short paragraph is judged by its neighbours too.

The network is trained on generated pages whose layouts and class names are
drawn at random, which takes some seconds and always gives the same weights. Menus,
notices, adverts and comments there use the words that they use on the web.
"""

from __future__ import annotations

import functools
import html
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .sample_pages import sample_page
from .words import ALPHANUMERIC, Texts, find_in, hash_words

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg(?=[\s/>])(?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+(?<=/)>"
    r"|<(script|style|noscript|template|iframe|svg)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.S | re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements that do not end a block of text.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
#: Elements without content, which never enclose a block.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that the start of the same kind of element ends.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())

#: Measures of each block, and the width of the network's state.
MEASURES, HIDDEN = 5, 16
TRAINING_PAGES = 2400
#: Names and words on fewer training pages than this are not learnt.
SEEN_PAGES = 24
#: Blocks at least this likely to be main text are kept.
LEAST_SCORE = 0.35
#: Inputs looked up at once.
LOOKUPS = 200_000
#: Blocks, padding included, that the network reads at once.
CELLS = 20_000


class Block(NamedTuple):
    text: str
    path: tuple[str, ...]
    linked: int


def page_blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, with character references decoded and
    white space turned into single spaces. Damaged markup is read as browsers
    do: unclosed elements end with the one around them."""
    blocks, stack, parts, at, links, linked = [], [], [], 0, 0, 0

    def end_block() -> None:
        nonlocal linked
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                blocks.append(Block(text, tuple(name for names in stack for name in names), linked))
            parts.clear()
        linked = 0

    for match in MARKUP.finditer(page):
        if match.start() > at:
            parts.append(page[at:match.start()])
            linked += links * (match.start() - at)
        at = match.end()
        if not (name := match[3]):
            continue
        name = name.lower()
        if name == "a":
            links = 0 if match[2] else 1
        if name in INLINE:
            continue
        end_block()
        if match[2]:
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] == name:
                    del stack[k:]
                    break
        elif name not in VOID:
            if name in SELF_CLOSING and stack and stack[-1][0] == name:
                stack.pop()
            found = " ".join(next(filter(None, names), "") for names in NAMES.findall(match[4])) if match[4] else ""
            stack.append((name, *(f".{part}" for part in re.findall(r"[a-z]+", found.lower()))))
    parts.append(page[at:])
    end_block()
    return blocks


@functools.lru_cache(maxsize=100_000)
def path_codes(path: tuple[str, ...]) -> np.ndarray:
    return np.unique([zlib.crc32(name.encode()) for name in path]).astype(np.uint64)


def block_codes(blocks: list[Block]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the names around each block and of its distinct words, with the block
    of each; and the number of words per block."""
    encoded = [block.text.encode() for block in blocks]
    texts = Texts(np.frombuffer(b"".join(encoded), np.uint8), np.cumsum([0, *map(len, encoded)]))
    words = hash_words(texts, ALPHANUMERIC)
    counts = np.diff(words.first)
    paths = [path_codes(block.path) for block in blocks]
    # The highest bit keeps words apart from names.
    code = np.concatenate([*paths, words.hashes | np.uint64(1 << 63)])
    owner = np.concatenate([np.repeat(np.arange(len(blocks)), list(map(len, paths))), np.repeat(np.arange(len(blocks)), counts)])
    order = np.lexsort((code, owner))
    code, owner = code[order], owner[order]
    new = np.ones(len(code), dtype=bool)
    new[1:] = (code[1:] != code[:-1]) | (owner[1:] != owner[:-1])
    return code[new], owner[new], counts


class Inputs(NamedTuple):
    """What the network reads of adjacent blocks: block i has the inputs
    ``number[first[i]:first[i + 1]]`` with their values, in order."""

    first: np.ndarray
    number: np.ndarray
    value: np.ndarray


def block_inputs(blocks: list[Block], known: np.ndarray) -> Inputs:
    """The known names and words of each block, and its measures."""
    code, owner, counts = block_codes(blocks)
    used = find_in(known, code)
    number, owner = np.searchsorted(known, code[used]), owner[used]
    word = known[number] >> np.uint64(63) == 1
    telling = np.bincount(owner[word], minlength=len(blocks))
    value = np.where(word, 1 / np.sqrt(np.maximum(telling, 1))[owner], 1)
    size = np.array([len(block.text) for block in blocks])
    measures = np.column_stack([
        np.log2(size + 1) / 8, np.minimum([block.linked for block in blocks] / size, 1), np.log2(counts + 1) / 8,
        [block.text[-1] in ".!?" for block in blocks], [min(len(block.path), 20) / 20 for block in blocks]])
    owner = np.concatenate([owner, np.repeat(np.arange(len(blocks)), MEASURES)])
    order = np.argsort(owner, kind="stable")
    number = np.concatenate([number, np.tile(len(known) + np.arange(MEASURES), len(blocks))])[order]
    value = np.concatenate([value, measures.ravel()])[order].astype(np.float32)
    return Inputs(np.searchsorted(owner[order], np.arange(len(blocks) + 1)), number, value)


def side_by_side(pages: list[Inputs]) -> Inputs:
    """The inputs of several pages as those of one row of blocks."""
    before = np.cumsum([0, *(len(page.number) for page in pages)])
    first = np.concatenate([[0], *(page.first[1:] + start for page, start in zip(pages, before))])
    return Inputs(first, np.concatenate([page.number for page in pages]), np.concatenate([page.value for page in pages]))


def looked_up(inputs: Inputs, weights: np.ndarray) -> np.ndarray:
    """The weighted sum of each block's inputs."""
    out, row = np.empty((len(inputs.first) - 1, weights.shape[1]), dtype=np.float32), 0
    while row < len(out):
        end = max(row + 1, int(np.searchsorted(inputs.first, inputs.first[row] + LOOKUPS, side="right")) - 1)
        part = slice(inputs.first[row], inputs.first[end])
        out[row:end] = np.add.reduceat(weights[inputs.number[part]] * inputs.value[part, None], inputs.first[row:end] - inputs.first[row])
        row = end
    return out


def input_slopes(inputs: Inputs, slopes: np.ndarray, count: int) -> np.ndarray:
    """The gradient of the weights, given that of each block's weighted sum."""
    owner = np.repeat(np.arange(len(slopes)), np.diff(inputs.first))
    order = np.argsort(inputs.number, kind="stable")
    number = inputs.number[order]
    begins = np.flatnonzero(np.append(True, number[1:] != number[:-1]))
    out = np.zeros((count, slopes.shape[1]), dtype=np.float32)
    out[number[begins]] = np.add.reduceat(slopes[owner[order]] * inputs.value[order, None], begins)
    return out


def new_network(rng: np.random.Generator, inputs: int) -> dict[str, np.ndarray]:
    """Weights of both reading directions and of the output."""
    weights = {"out": rng.normal(0, 0.2, 2 * HIDDEN), "bias": np.zeros(1)}
    for way in ("forth", "back"):
        weights |= {f"{way}.in": np.zeros((inputs, 4 * HIDDEN)), f"{way}.again": rng.normal(0, 0.2, (HIDDEN, 4 * HIDDEN)),
                    f"{way}.bias": np.repeat([0.0, 1, 0, 0], HIDDEN) + rng.normal(0, 0.1, 4 * HIDDEN)}
    return {name: value.astype(np.float32) for name, value in weights.items()}


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def read_one_way(drive: np.ndarray, mask: np.ndarray, again: np.ndarray):
    """The state after each step of an LSTM over the weighted inputs ``drive`` (steps,
    pages, gates), and what is needed to learn from it. Padding leaves it at zero."""
    state = cell = np.zeros((drive.shape[1], HIDDEN), dtype=np.float32)
    states, steps = [], []
    for t in range(len(drive)):
        gates = drive[t] + state @ again
        let_in, keep, show = (sigmoid(gates[:, k * HIDDEN:(k + 1) * HIDDEN]) for k in (0, 1, 3))
        new = np.tanh(gates[:, 2 * HIDDEN:3 * HIDDEN])
        before, past = cell, state
        cell = (keep * cell + let_in * new) * mask[t]
        state = show * np.tanh(cell)
        states.append(state)
        steps.append((let_in, keep, new, show, before, past, cell))
    return np.stack(states), steps


def learn_one_way(mask: np.ndarray, again: np.ndarray, steps: list, error: np.ndarray):
    """Gradients of one direction's weighted inputs and of its other weights, given
    the error of each state."""
    drive = np.zeros((*mask.shape[:2], 4 * HIDDEN), dtype=np.float32)
    to_again = np.zeros_like(again)
    of_state = of_cell = np.zeros((mask.shape[1], HIDDEN), dtype=np.float32)
    for t in range(len(mask) - 1, -1, -1):
        let_in, keep, new, show, before, past, cell = steps[t]
        of_state, bent = of_state + error[t], np.tanh(cell)
        of_cell = (of_cell + of_state * show * (1 - bent**2)) * mask[t]
        drive[t] = np.concatenate([
            of_cell * new * let_in * (1 - let_in), of_cell * before * keep * (1 - keep),
            of_cell * let_in * (1 - new**2), of_state * bent * show * (1 - show)], axis=1)
        to_again += past.T @ drive[t]
        of_state, of_cell = drive[t] @ again.T, of_cell * keep
    return drive, to_again, drive.sum(axis=(0, 1))


def cells(sizes: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Step and column of each block when pages of these sizes stand side by side, and
    which cells are filled."""
    step, column = np.concatenate([np.arange(size) for size in sizes]), np.repeat(np.arange(len(sizes)), sizes)
    mask = np.zeros((max(sizes), len(sizes), 1), dtype=np.float32)
    mask[step, column] = 1
    return step, column, mask


def read_pages(net: dict[str, np.ndarray], inputs: Inputs, step: np.ndarray, column: np.ndarray, mask: np.ndarray):
    """How likely each block is main text, with both directions' states."""
    ways = []
    for way, turn in (("forth", 1), ("back", -1)):
        drive = np.zeros((*mask.shape[:2], 4 * HIDDEN), dtype=np.float32)
        drive[step, column] = looked_up(inputs, net[f"{way}.in"]) + net[f"{way}.bias"]
        ways.append(read_one_way(drive[::turn], mask[::turn], net[f"{way}.again"]))
    both = np.concatenate([ways[0][0], ways[1][0][::-1]], axis=2)
    return sigmoid(both @ net["out"] + net["bias"]), both, ways[0][1], ways[1][1]


@functools.lru_cache(maxsize=1)
def trained_network(pages: int = TRAINING_PAGES, batch: int = 24, epochs: int = 6, rate: float = 0.01) -> dict[str, np.ndarray]:
    """Fit the network to generated pages by gradient descent (Adam)."""
    rng = np.random.default_rng(5)
    examples = []
    for _ in range(pages):
        page, main = sample_page(rng)
        blocks = page_blocks(page)
        examples.append((blocks, np.array([block.text in main for block in blocks], dtype=np.float32)))
    seen, pages_with = np.unique(np.concatenate([np.unique(block_codes(blocks)[0]) for blocks, _ in examples]), return_counts=True)
    known = seen[pages_with >= SEEN_PAGES]
    examples = [(block_inputs(blocks, known), labels) for blocks, labels in examples]
    net, turn = new_network(rng, len(known) + MEASURES), 0
    mean, spread = ({name: np.zeros_like(value) for name, value in net.items()} for _ in range(2))
    for _ in range(epochs):
        order = rng.permutation(pages)
        for at in range(0, pages, batch):
            chosen = [examples[k] for k in order[at:at + batch]]
            inputs = side_by_side([page for page, _ in chosen])
            step, column, mask = cells([len(labels) for _, labels in chosen])
            said, both, forth, back = read_pages(net, inputs, step, column, mask)
            truth = np.zeros(said.shape, dtype=np.float32)
            truth[step, column] = np.concatenate([labels for _, labels in chosen])
            error = (said - truth) * mask[:, :, 0] / mask.sum()
            states = error[:, :, None] * net["out"]
            found = {"out": np.tensordot(error, both, ([0, 1], [0, 1])), "bias": error.sum(keepdims=True).reshape(1)}
            for way, turned, steps, errors in (("forth", 1, forth, states[:, :, :HIDDEN]), ("back", -1, back, states[::-1, :, HIDDEN:])):
                drive, found[f"{way}.again"], found[f"{way}.bias"] = learn_one_way(mask[::turned], net[f"{way}.again"], steps, errors)
                found[f"{way}.in"] = input_slopes(inputs, drive[::turned][step, column], len(net[f"{way}.in"]))
            slower = rate * (1 - turn / (epochs * len(range(0, pages, batch))))
            turn += 1
            for name, slope in found.items():
                mean[name] = 0.9 * mean[name] + 0.1 * slope
                spread[name] = 0.99 * spread[name] + 0.01 * slope**2
                net[name] = net[name] - slower * (mean[name] / (1 - 0.9**turn)) / (np.sqrt(spread[name] / (1 - 0.99**turn)) + 1e-8)
    return net | {"known": known}


def label_pages(net: dict[str, np.ndarray], pages: list[list[Block]]) -> Iterator[tuple[int, str]]:
    """Each page's number and main text; pages of similar length are read together."""
    order = sorted((k for k, blocks in enumerate(pages) if blocks), key=lambda k: len(pages[k]))
    yield from ((k, "") for k, blocks in enumerate(pages) if not blocks)
    while order:
        count = max(1, min(len(order), CELLS // len(pages[order[-1]])))
        group, order = order[-count:], order[:-count]
        said = read_pages(net, block_inputs([block for k in group for block in pages[k]], net["known"]), *cells([len(pages[k]) for k in group]))[0]
        for column, k in enumerate(group):
            yield k, " ".join(block.text for block, score in zip(pages[k], said[:, column]) if score >= LEAST_SCORE)


def extract_main_text(pages: DataFrame, net: dict[str, np.ndarray]) -> DataFrame:
    """Per page: ``page_id``, ``url``, ``text`` (its main text, empty if it has
    none) and ``n_chars``. A null page counts as empty; repeated rows repeat."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                blocks = [page_blocks(page or "") for page in part["html"].to_pylist()]
                texts = [text for _, text in sorted(label_pages(net, blocks))]
                yield pa.RecordBatch.from_pydict({
                    "page_id": part["page_id"], "url": part["url"], "text": pa.array(texts, pa.string())})

    found = pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(extract, "page_id long, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))


def page_main_texts(spark, folder: str) -> DataFrame:
    """The main text of all pages of a folder of tables."""
    return extract_main_text(read_table(spark, folder, "pages"), trained_network())
