"""BPE encoding and decoding of whole texts, long unsplit runs included.

White space ends every token of the vocabularies handled here, so a text is encoded
run by run (a run is what lies between white space) and runs seen before are looked
up. A run too long for one call is cut into pieces that are encoded together, in
parallel; pieces are then joined pairwise, as in a binary tree. Around each join a
window of text is encoded again and widened until it has a token in common with
the left side and one with the right side: same place, same id. A sequence of BPE
tokens is the right one exactly if every two neighbours are, so the two sides,
spliced at those shared tokens, give what encoding the whole run would have given.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from droughtlens.llm.rows import map_texts

# Runs longer than this many characters are encoded in pieces of at most this length.
PIECE_CHARS = 2048
# First window on either side of a join, in characters.
WINDOW_CHARS = 16
# Bytes of runs and ids that a task remembers in each of two generations, and what an entry takes besides.
REMEMBERED, ENTRY_BYTES = 64 << 20, 150

# What Unicode calls White_Space; str.split() would also take U+001C to U+001F.
SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
SEPARATORS = re.compile(r"[\x1c-\x1f]")

Token = tuple[int, int, int]  # start, end, id


@lru_cache(maxsize=1)
def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a local file, neither truncating nor padding; a worker process keeps the last one."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode(tokenizer: Tokenizer, text: str, pieces: list[tuple[int, int]]) -> list[list[Token]]:
    """Tokens of each (start, end) piece of ``text``, placed in the whole text."""
    coded = tokenizer.encode_batch([text[a:b] for a, b in pieces], add_special_tokens=False)
    return [
        [(a + s, a + e, i) for (s, e), i in zip(x.offsets, x.ids, strict=True)]
        for (a, _), x in zip(pieces, coded, strict=True)
    ]


def _shared(left: list[Token], right: list[Token], low: int, high: int, last: bool) -> tuple[int, int] | None:
    """Positions in both lists of a token that lies strictly inside (low, high): the last such or the first."""
    # A character may give several tokens with equal places; only places that one token has count.
    def alone(tokens: list[Token]) -> dict[Token, int]:
        return {
            t: k for k, t in enumerate(tokens)
            if low < t[0] and t[1] < high and t[0] < t[1]
            and (k == 0 or tokens[k - 1][1] <= t[0]) and (k + 1 == len(tokens) or tokens[k + 1][0] >= t[1])
        }

    there = alone(right)
    both = [(k, there[t]) for t, k in alone(left).items() if t in there]
    return (max(both) if last else min(both)) if both else None


def join_pieces(tokenizer: Tokenizer, text: str, left: list[Token], right: list[Token],
                start: int, middle: int, end: int, window: int = WINDOW_CHARS) -> list[Token]:
    """The tokens of ``text[start:end]`` from those of its parts before and after ``middle``."""
    while True:
        a, b = max(start, middle - window), min(end, middle + window)
        [seam] = _encode(tokenizer, text, [(a, b)])
        # Where the window reaches an end of the stretch nothing was cut, so its tokens stand.
        first = _shared(left, seam, a, middle, last=False) if a > start else None
        last = _shared(seam, right, middle, b, last=True) if b < end else None
        if (a == start or first) and (b == end or last):
            i, j = first or (0, 0)
            k, m = last or (len(seam), len(right))
            return left[:i] + seam[j:k] + right[m:]
        window *= 2


def letter_table(tokenizer: Tokenizer) -> dict[int, str]:
    """How the vocabulary writes each Latin-1 letter.

    Such letters are normalised one by one and never split from each other, so words of
    them can go to the model without the normaliser and the splitter.
    """
    def written(letter: str) -> str:
        if tokenizer.normalizer:
            letter = tokenizer.normalizer.normalize_str(letter)
        return "".join(x for x, _ in tokenizer.pre_tokenizer.pre_tokenize_str(letter))

    return {c: written(chr(c)) for c in range(256) if chr(c).isalpha()}


def is_plain_word(run: str) -> bool:
    return run.isalpha() and (run.isascii() or max(run) <= "\xff") and len(run) < 100


def encode_run(tokenizer: Tokenizer, run: str, piece_chars: int = PIECE_CHARS) -> list[int]:
    """Ids of a text without white space: pieces in parallel, joined as a tree."""
    if len(run) <= piece_chars:
        return tokenizer.encode(run, add_special_tokens=False).ids
    cuts = [*range(0, len(run), piece_chars), len(run)]
    spans = list(zip(cuts, cuts[1:], strict=False))
    coded = _encode(tokenizer, run, spans)
    while len(spans) > 1:
        joined_spans, joined = [], []
        for k in range(0, len(spans) - 1, 2):
            (a, m), (_, b) = spans[k], spans[k + 1]
            joined.append(join_pieces(tokenizer, run, coded[k], coded[k + 1], a, m, b))
            joined_spans.append((a, b))
        if len(spans) % 2:
            joined.append(coded[-1])
            joined_spans.append(spans[-1])
        spans, coded = joined_spans, joined
    return [i for _, _, i in coded[0]]


class RunMemory(dict):
    """Ids of runs as little-endian bytes, encoded on first sight.

    Two generations bound the memory: one that holds ``limit`` bytes becomes the older, and
    what is met again moves back into the younger. ``lead`` is how the vocabulary writes what
    stands before each run.
    """

    def __init__(self, tokenizer: Tokenizer, encode: Callable[[str], list[int]], width: str, limit: int = REMEMBERED,
                 lead: str = ""):
        self.encode_run, self.width, self.limit, self.older, self.lead = encode, width, limit, {}, lead
        self.held = 0
        self.model, self.letters = tokenizer.model, letter_table(tokenizer)
        self.tails = {x: np.array(tokenizer.encode(x, add_special_tokens=False).ids, width).tobytes() for x in ",."}

    def __missing__(self, run: str) -> bytes:
        ids = self.older.get(run)
        if ids is None:
            if run[-1:] in self.tails and run[:-1].lower().isalpha():
                # Letters that stay letters in lower case share no token with what follows them.
                ids = self[run[:-1]] + self.tails[run[-1]]
            elif is_plain_word(run):
                tokens = self.model.tokenize(self.lead + run.translate(self.letters))
                ids = np.array([t.id for t in tokens], self.width).tobytes()
            else:
                ids = np.array(self.encode_run(run), self.width).tobytes()
        self.held += ENTRY_BYTES + len(run) + len(ids)
        if self.held > self.limit:
            self.older, self.held = dict(self), 0
            self.clear()
        self[run] = ids
        return ids


class RunEncoder:
    """Encodes texts run by run, for tokenizers that drop white space."""

    def __init__(self, path: str, piece_chars: int = PIECE_CHARS):
        self.tokenizer = load_tokenizer(path)
        self.known = RunMemory(self.tokenizer, lambda run: encode_run(self.tokenizer, run, piece_chars), "<u4")

    def encode(self, text: str) -> np.ndarray:
        """The ids that the tokenizer gives for the whole text."""
        runs = SPACE.split(text) if SEPARATORS.search(text) else text.split()
        return np.frombuffer(b"".join(map(self.known.__getitem__, runs)), "<u4")


def with_round_trip(docs: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` (array of int) and ``decoded`` (the text decoded from them).

    ``tokenizer_path`` is a tokenizer file with word-end tokens that drops white
    space; every worker must find it there. A null or empty text has no ids and
    decodes to ''. Rows are independent: repeated rows and null keys stay as they are.
    """

    def make():
        encoder = RunEncoder(tokenizer_path)  # goes with its task

        def compute(texts):
            ids = [encoder.encode(x).tolist() for x in texts]
            return {"token_ids": ids, "decoded": encoder.tokenizer.decode_batch(ids, skip_special_tokens=False)}

        return compute

    return map_texts(docs, text, make, "token_ids array<int>, decoded string")


def token_digests(docs: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """``docs`` with the number of ids and digests of the ids and of the decoded text.

    ``ids_sha256`` is taken over the decimal ids joined by one space. The digests are
    made where the ids are, so that the ids need not travel back from the workers.
    """

    def make():
        encoder = RunEncoder(tokenizer_path)  # goes with its task
        decimal = [str(i) for i in range(encoder.tokenizer.get_vocab_size())]

        def compute(texts):
            ids = [encoder.encode(x).tolist() for x in texts]
            decoded = encoder.tokenizer.decode_batch(ids, skip_special_tokens=False)
            return {
                "n_tokens": [len(x) for x in ids],
                "ids_sha256": [hashlib.sha256(" ".join(map(decimal.__getitem__, x)).encode()).hexdigest() for x in ids],
                "decoded_sha256": [hashlib.sha256(x.encode()).hexdigest() for x in decoded],
            }

        return compute

    return map_texts(docs, text, make, "n_tokens long, ids_sha256 string, decoded_sha256 string")
