"""Byte-pair encoding by proposal and check.

Each distinct word is first cut greedily into its longest known tokens. Such a
cut is the one that merging would give if no merge could have joined two
neighbouring tokens across their border at any time, which is checked for all
pairs of all words at once. Only words that fail are merged step by step.

Covers vocabulary files of the ``tokenizers`` library for lower-cased text
with a mark on the last token of a word and no decoder. Letters that Unicode
gained after version 15 can be cut differently from the library, which has a
character table of its own.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from flatscope.llm.texts import slices, text_bytes, word_ranges, word_strings

# A run of letters, an English contraction, a digit, or a run of other marks.
WORD = r"\p{L}+|'s|'t|'re|'ve|'m|'ll|'d|\p{N}|[^\s\p{L}\p{N}]+"
LONG_WORD = 48
NEVER = np.iinfo(np.int64).max
MERGED_AT_ONCE = 5_000
SLICE_BYTES = 3_000_000
CACHED = 400_000
# The symbols of a word are its bytes and a mark behind the last one.
END = 256
SYMBOLS = 257
_NO_SPACE = np.arange(256) != 32


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary: itself, or the next one from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(rest)) for b in range(256)]


@dataclass
class Vocabulary:
    """Tokens by id, and for the border check: each token's two parts, its rank, and the rank of every merge."""

    tokens: list[str]
    special: dict[str, int]
    inner: np.ndarray  # the token of each byte, inside a word and at its end
    last: np.ndarray
    length: np.ndarray  # of each token in bytes
    step_key: np.ndarray  # a tree of all tokens' beginnings: node * SYMBOLS + next symbol, in order
    step_node: np.ndarray
    token_of: np.ndarray  # the token that ends at each node, or -1
    left: np.ndarray
    right: np.ndarray
    rank: np.ndarray
    merge_key: np.ndarray
    merge_rank: np.ndarray
    made: np.ndarray  # the token that the merge of each rank gives
    merges: dict[tuple[int, int], tuple[int, int]]

    def merged_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair; NEVER if there is none."""
        key = a * len(self.tokens) + b
        at = np.minimum(np.searchsorted(self.merge_key, key), len(self.merge_key) - 1)
        return np.where(self.merge_key[at] == key, self.merge_rank[at], NEVER)

    def fit_together(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves the border between tokens a and b alone, for each pair.

        Going back in time, the token at the border that was made last is
        taken apart. Two parts that stood side by side at the border would
        have been merged if that merge came before the ones that used them up.
        At equal rank the merge further left comes first.
        """
        good = np.ones(len(a), bool)
        going = np.arange(len(a))
        a, b = a.copy(), b.copy()
        a_used, b_used = np.full(len(a), NEVER), np.full(len(a), NEVER)
        while len(going):
            across = self.merged_rank(a, b)
            bad = (across != NEVER) & (across < a_used) & (across <= b_used)
            good[going[bad]] = False
            split_b = self.rank[b] >= self.rank[a]
            whole = (self.rank[a] < 0) & (self.rank[b] < 0)
            a_used, b_used = np.where(split_b, a_used, self.rank[a]), np.where(split_b, self.rank[b], b_used)
            a, b = np.where(split_b, a, self.right[a]), np.where(split_b, self.left[b], b)
            stay = ~bad & ~whole
            going, a, b, a_used, b_used = going[stay], a[stay], b[stay], a_used[stay], b_used[stay]
        return good

    def longest(self, symbols: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The longest token that begins at each of the given places.

        In ``symbols`` words follow each other, each with END behind it. Inside a
        word only tokens that leave room for its last token count.
        """
        found = np.full(len(place), -1)
        going, node = np.arange(len(place)), np.zeros(len(place), np.int64)
        while len(going):
            symbol = symbols[place]
            key = node * SYMBOLS + symbol
            at = np.minimum(np.searchsorted(self.step_key, key), len(self.step_key) - 1)
            known = self.step_key[at] == key
            going, node, place, symbol = going[known], self.step_node[at[known]], place[known] + 1, symbol[known]
            token = self.token_of[node]
            good = (token >= 0) & ((symbol == END) | (symbols[np.minimum(place, len(symbols) - 1)] != END))
            found[going[good]] = token[good]
            more = symbol != END
            going, node, place = going[more], node[more], place[more]
        return found

    def merge(self, word: bytes) -> list[int]:
        """The tokens of a word by merging the pair of lowest rank, leftmost first, until none is left."""
        parts = [*self.inner[list(word[:-1])].tolist(), int(self.last[word[-1]])]
        while len(parts) > 1:
            ranked = [self.merges.get(pair, (NEVER, 0)) for pair in zip(parts, parts[1:])]
            rank, token = min(ranked)
            if rank == NEVER:
                break
            joined, at = [], 0
            while at < len(parts):
                if at + 1 < len(parts) and self.merges.get((parts[at], parts[at + 1]), (NEVER, 0))[0] == rank:
                    joined.append(token)
                    at += 2
                else:
                    joined.append(parts[at])
                    at += 1
            parts = joined
        return parts

    def merge_all(self, words: list[bytes]) -> np.ndarray:
        """What ``merge`` gives for each word, filled up with -1; one merge of every word at a time."""
        size = np.fromiter(map(len, words), np.int64, len(words))
        column, width = np.arange(size.max()), int(size.max())
        parts = np.full((len(words), width), -1)
        letters = np.frombuffer(b"".join(words), np.uint8)
        parts[column < size[:, None]] = self.inner[letters]
        parts[np.arange(len(words)), size - 1] = self.last[letters[np.cumsum(size) - 1]]
        ranks = np.full((len(words), width), NEVER)  # of the merge with the part to the right
        pair = column[:-1] < size[:, None] - 1
        ranks[:, :-1][pair] = self.merged_rank(parts[:, :-1][pair], parts[:, 1:][pair])
        going = np.arange(len(words))
        while True:
            at = ranks[going].argmin(axis=1)
            best = ranks[going, at]
            going, at, best = going[best < NEVER], at[best < NEVER], best[best < NEVER]
            if not len(going):
                return parts
            shifted = np.minimum(column + (column > at[:, None]), width - 1)
            moved, rank = np.take_along_axis(parts[going], shifted, 1), np.take_along_axis(ranks[going], shifted, 1)
            moved[:, -1], rank[:, -1] = np.where(at == width - 1, moved[:, -1], -1), NEVER
            line = np.arange(len(going))
            moved[line, at] = self.made[best]
            for near in (at - 1, at):
                real = (near >= 0) & (near < width - 1)
                a, b = moved[line[real], near[real]], moved[line[real], near[real] + 1]
                rank[line[real], near[real]] = np.where(b >= 0, self.merged_rank(a, np.maximum(b, 0)), NEVER)
            parts[going], ranks[going] = moved, rank

    def propose(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Word and token of the longest tokens, one behind the other, of every word."""
        size = np.fromiter(map(len, words), np.int64, len(words))
        symbols = np.frombuffer(b" ".join([*words, b""]), np.uint8).astype(np.int64)
        end = np.cumsum(size + 1) - 1
        symbols[end] = END
        steps, going, place = [], np.arange(len(words)), end - size
        while len(going):
            token = self.longest(symbols, place)
            steps.append((going, token))
            place = place + self.length[token]
            more = place < end[going]
            going, place = going[more], place[more]
        of, token = (np.concatenate(c) for c in zip(*steps))
        order = np.argsort(of, kind="stable")
        return of[order], token[order]

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all words in a row, and the number of tokens of each word."""
        of, token = self.propose(words)
        pair = np.flatnonzero(of[1:] == of[:-1])
        failed = np.unique(of[pair[~self.fit_together(token[pair], token[pair + 1])]])
        good = np.ones(len(words), bool)
        good[failed] = False
        done = [(of[good[of]], token[good[of]])]
        # Words of similar length together, so that short ones don't wait for long ones.
        failed = sorted(failed.tolist(), key=lambda i: len(words[i]))
        short = [i for i in failed if len(words[i]) <= LONG_WORD]
        for at in range(0, len(short), MERGED_AT_ONCE):
            some = np.array(short[at:at + MERGED_AT_ONCE])
            parts = self.merge_all([words[i] for i in some.tolist()])
            done.append((np.repeat(some, (parts >= 0).sum(axis=1)), parts[parts >= 0]))
        for i in failed[len(short):]:
            tokens = self.merge(words[i])
            done.append((np.full(len(tokens), i), np.array(tokens, np.int64)))
        of, token = (np.concatenate(c) for c in zip(*done))
        return token[np.argsort(of, kind="stable")], np.bincount(of, minlength=len(words))


def _tree(tokens: dict[tuple[int, ...], int]) -> tuple[np.ndarray, ...]:
    """step_key, step_node and token_of of the given tokens, each a row of symbols."""
    node_of, steps, token_of = {(): 0}, {}, [-1]
    for symbols, token in tokens.items():
        for i in range(1, len(symbols) + 1):
            if symbols[:i] not in node_of:
                node_of[symbols[:i]] = len(token_of)
                steps[node_of[symbols[:i - 1]] * SYMBOLS + symbols[i - 1]] = len(token_of)
                token_of.append(-1)
        token_of[node_of[symbols]] = token
    key = np.array(sorted(steps))
    return key, np.array([steps[k] for k in key.tolist()]), np.array(token_of)


def load(path: str) -> Vocabulary:
    """Read a vocabulary file of the ``tokenizers`` library on the driver."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    model = content["model"]
    mark = model["end_of_word_suffix"]
    if not mark or content["decoder"] is not None:
        raise ValueError(f"{path}: only vocabularies with a word-end mark and no decoder are supported")
    ids = dict(model["vocab"])
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    tokens = [""] * (max([*ids.values(), *special.values()]) + 1)
    for token, i in [*ids.items(), *special.items()]:
        tokens[i] = token
    left, right, rank = np.zeros(len(tokens), np.int64), np.zeros(len(tokens), np.int64), np.full(len(tokens), -1)
    merges = {}
    for n, (a, b) in enumerate(model["merges"]):
        made = ids[a + b]
        merges[ids[a], ids[b]] = (n, made)
        if rank[made] < 0:
            left[made], right[made], rank[made] = ids[a], ids[b], n
    key = np.array([a * len(tokens) + b for a, b in merges], np.int64)
    order = np.argsort(key)
    # Only tokens that merging can make are proposed.
    byte_of = {letter: b for b, letter in enumerate(byte_letters())}
    usable = {}
    for token, i in ids.items():
        word = token.removesuffix(mark) if token != mark else token
        if token not in special and (rank[i] >= 0 or len(word) == 1) and all(c in byte_of for c in word):
            usable[(*(byte_of[c] for c in word), *([END] if word != token else []))] = i
    length = np.zeros(len(tokens), np.int64)
    length[list(usable.values())] = [len(symbols) - (symbols[-1] == END) for symbols in usable]
    inner, last = (np.array([usable.get((b, *end), -1) for b in range(256)]) for end in ((), (END,)))
    ranks, made = np.array(list(merges.values()), np.int64).reshape(-1, 2).T
    return Vocabulary(tokens, special, inner, last, length, *_tree(usable), left, right, rank, key[order], ranks[order],
                      np.array([ids[a + b] for a, b in model["merges"]], np.int64), merges)


@dataclass
class Encoded:
    """Texts met so far and their tokens, one behind the other."""

    number: dict[str, int] = field(default_factory=dict)
    start: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    size: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    flat: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int32))

    def add(self, texts: list[str], flat: np.ndarray, size: np.ndarray) -> None:
        self.number.update(zip(texts, range(len(self.number), len(self.number) + len(texts))))
        self.start = np.concatenate([self.start, len(self.flat) + np.cumsum(size) - size])
        self.size = np.concatenate([self.size, size])
        self.flat = np.concatenate([self.flat, flat.astype(np.int32)])

    def numbers(self, texts: list[str]) -> np.ndarray:
        return np.fromiter(map(self.number.__getitem__, texts), np.int64, len(texts))

    def tokens(self, at: np.ndarray) -> np.ndarray:
        size = self.size[at]
        before = np.cumsum(size) - size
        return self.flat[np.repeat(self.start[at] - before, size) + np.arange(int(size.sum()))]


class Cache:
    """Tokens of the pieces and words met so far. Each table is emptied when it has grown large.

    A piece is what stands between two spaces: no word reaches beyond it.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        # Words, and the spaces that part the pieces they come from.
        self.word = regex.compile(f"{WORD}| ")
        self.words, self.pieces = Encoded(), self._special()

    def _special(self) -> Encoded:
        special = Encoded()
        special.add(list(self.vocabulary.special), np.array([*self.vocabulary.special.values()], np.int64), np.ones(len(self.vocabulary.special), np.int64))
        return special

    def numbers(self, pieces: list[str]) -> np.ndarray:
        """The place of each of the different pieces in the table of pieces, which gets the new ones."""
        if len(self.pieces.number) > CACHED:
            self.pieces = self._special()
        if len(self.words.number) > CACHED:
            self.words = Encoded()
        known = self.pieces.number
        new = [piece for piece in pieces if piece not in known]
        if new:
            found = self.word.findall(_lower(unicodedata.normalize("NFC", " ".join(new))))
            space = np.array([w == " " for w in found], bool)
            of, words = np.cumsum(space)[~space], [w for w in found if w != " "]
            unknown = [w for w in dict.fromkeys(words) if w not in self.words.number]
            if unknown:
                self.words.add(unknown, *self.vocabulary.encode_words([w.encode() for w in unknown]))
            at = self.words.numbers(words)
            self.pieces.add(new, self.words.tokens(at), np.bincount(of, self.words.size[at], len(new)).astype(np.int64))
        return self.pieces.numbers(pieces)

    def look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The places of all pieces of the texts in the table of pieces, and the n + 1 offsets of the texts in them."""
        data, offsets = text_bytes(texts)
        start, end = word_ranges(data, offsets, _NO_SPACE)
        pieces = word_strings(data, _NO_SPACE, start, end).dictionary_encode()
        return self.numbers(pieces.dictionary.to_pylist())[pieces.indices.to_numpy()], np.searchsorted(start, offsets)


def _lower(text: str) -> str:
    """Lower case character by character: a sigma at a word's end is no exception."""
    return "".join(map(str.lower, text)) if "Σ" in text else text.lower()


def _with_special_apart(texts: pa.Array, special: dict[str, int]) -> tuple[pa.Array, np.ndarray]:
    """The texts cut before and behind the names of special tokens, and the n + 1 offsets of the texts in the parts."""
    holds = np.zeros(len(texts), bool)
    for name in special:
        holds |= pc.match_substring(texts, name).to_numpy(zero_copy_only=False)
    if not holds.any():
        return texts, np.arange(len(texts) + 1)
    cut = regex.compile(f"({'|'.join(map(regex.escape, special))})")
    parts = [cut.split(text) if has else [text] for text, has in zip(texts.to_pylist(), holds.tolist())]
    return pa.array([p for part in parts for p in part], texts.type), np.concatenate([[0], np.cumsum(list(map(len, parts)))])


def _encoded(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[tuple[pa.RecordBatch, Cache, np.ndarray, np.ndarray]]:
    """Each slice of the (doc_id, text) rows with the places of its texts' pieces in the cache, and the texts' offsets in them."""
    cache = Cache(vocabulary)
    for batch in slices(batches, 1, SLICE_BYTES):
        texts, of_text = _with_special_apart(pc.fill_null(batch.column(1), ""), vocabulary.special)
        at, offsets = cache.look_up(texts)
        yield batch, cache, at, offsets[of_text]


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(doc_id, ids): the token ids of every whole text, without added special tokens.

    Names of special tokens that stand in a text become these tokens. Null
    and empty texts have no tokens. Other columns are not read.
    """

    def encoded(batches):
        for batch, cache, at, offsets in _encoded(batches, vocabulary):
            ends = np.concatenate([[0], np.cumsum(cache.pieces.size[at])])[offsets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(cache.pieces.tokens(at), pa.int32()))], ["doc_id", "ids"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(encoded, f"doc_id {kind}, ids array<int>")


def count_tokens(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(doc_id, n_tokens): how many ids ``encode`` gives for every text."""

    def counted(batches):
        for batch, cache, at, offsets in _encoded(batches, vocabulary):
            total = np.concatenate([[0], np.cumsum(cache.pieces.size[at])])[offsets]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(total))], ["doc_id", "n_tokens"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(counted, f"doc_id {kind}, n_tokens long")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(doc_id, ids, text): the tokens of ``ids`` with one space between them, special tokens included; null counts as none."""
    tokens = vocabulary.tokens

    def decoded(batches):
        names = pa.array(tokens)
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                ids = pc.fill_null(part.column(1), pa.scalar([], part.column(1).type))
                size = pc.list_value_length(ids).to_numpy()
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(size)]), pa.int32()), names.take(ids.flatten()))
                yield pa.RecordBatch.from_arrays([*part.columns, pc.binary_join(lists, " ")], ["doc_id", "ids", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decoded, f"doc_id {kind}, ids array<int>, text string")
