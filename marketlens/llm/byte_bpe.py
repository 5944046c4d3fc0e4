"""Token ids and prefix token counts of a byte-level BPE tokenizer, remembered per word.

Byte-level BPE first splits a text into short pieces and never joins tokens across them, and a
piece never runs from a visible character into white space. So a text can be cut before every
run of white space, and the result of each part reused: words repeat, and only new ones cost work.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import ahocorasick
import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

# White space as Unicode defines it, which the tokenizer's split pattern follows.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PARTS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
SPACE_IN_RUN = re.compile(f"[{SPACE}] ")
LONG_RUNS = re.compile(f"(?<![{SPACE}])[{SPACE}]{{2,}}+(?=[^{SPACE}])")
# Runs of white space that tiktoken's pattern search may give up on.
VAST_RUN = re.compile(f"[{SPACE}]{{100000}}")
# The split pattern of the byte-level pre-tokenizer.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
REMEMBERED = 500_000


class Remembered(dict):
    """Results per text part, computed when first asked for.

    Parts over 64 characters, and any beyond the first ``REMEMBERED``, are not kept, so memory
    stays bounded; frequent words come early.
    """

    def __init__(self, compute, lead: str = ""):
        super().__init__()
        self.compute, self.lead = compute, lead

    def __missing__(self, part: str) -> bytes:
        value = self.compute(self.lead + part)
        if len(part) <= 64 and len(self) < REMEMBERED:
            self[part] = value
        return value


def visible_bytes() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class TokenIds:
    """Token ids of whole texts, as the vocabulary file gives them.

    The file's vocabulary runs in tiktoken, which gives the same ids several times faster; ids of
    merged tokens must follow the order of the merges, as they do in such files. Texts with a vast run of
    white space go through the file's own library.
    """

    def __init__(self, path: str):
        self.tokenizer = tokenizer = Tokenizer.from_file(path)
        special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
        byte_of = visible_bytes()
        ranks = {bytes(byte_of[c] for c in token): i for token, i in tokenizer.get_vocab(False).items()
                 if token not in special}
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=PIECES.pattern, mergeable_ranks=ranks,
                                          special_tokens=special)

    def encode(self, text: str | None) -> np.ndarray:
        if not text:
            return np.zeros(0, np.uint32)
        if len(text) >= 100_000 and VAST_RUN.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        return self.encoding.encode_to_numpy(text, allowed_special="all")


class PrefixCounts:
    """For every character of a text, by how much it changes the token count of the text so far.

    The running sum of these signed bytes is the exact token count of every prefix. Within a piece
    they come from dynamic programming: the last token of a prefix is the one vocabulary entry
    that ends it and that BPE keeps apart from the last token before it, so each count is the
    count of a shorter prefix plus one.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.special_pattern = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))
                                          or "(?!)")
        self.pieces = Remembered(self.piece)
        self.plain, self.spaced = Remembered(self.part), Remembered(self.part, " ")
        model = json.loads(self.tokenizer.to_str())["model"]
        byte_of = {c: chr(b) for c, b in visible_bytes().items()}
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        number = {chr(b): b for b in range(256)}  # bytes first, then tokens in the order of their merges
        self.halves: list[tuple[int, int]] = [(-1, -1)] * 256
        for left, right in merges:
            left, right = ("".join(byte_of[c] for c in side) for side in (left, right))
            self.halves.append((number[left], number[right]))
            number[left + right] = len(self.halves) - 1
        self.joined = {pair: k for k, pair in enumerate(self.halves) if k >= 256}
        self.endings = ahocorasick.Automaton()
        for token, k in number.items():
            self.endings.add_word(token, (len(token), k))
        self.endings.make_automaton()
        self.apart: dict[tuple[int, int], bool] = {}

    def keeps_apart(self, left: int, right: int) -> bool:
        """Whether BPE leaves these two neighbouring tokens as they are.

        Merges are undone from the latest to the first. The two tokens that meet at the border at
        any moment must not have a merge that comes before the one that replaced either of them.
        """
        until = len(self.halves)
        while True:
            if self.joined.get((left, right), until) < until:
                return False
            if max(left, right) < 256:
                return True
            if left > right:
                until, left = left, self.halves[left][1]
            else:
                until, right = right + 1, self.halves[right][0]

    def piece_counts(self, piece: str) -> list[int]:
        """Token counts of the prefixes of one piece, one for each character."""
        data = piece.encode()
        counts, last, known, apart = [0] * (len(data) + 1), [-1] * (len(data) + 1), -1, self.apart
        for end, (length, token) in self.endings.iter(data.decode("latin-1")):
            if end == known:
                continue
            start = end + 1 - length
            before = last[start]
            if before >= 0:
                fits = apart.get((before, token))
                if fits is None:
                    if len(apart) >= REMEMBERED:
                        apart.clear()
                    fits = apart[before, token] = self.keeps_apart(before, token)
                if not fits:
                    continue
            known, last[end + 1], counts[end + 1] = end, token, counts[start] + 1
        if len(data) == len(piece):
            return counts[1:]
        return [counts[k] for k in range(1, len(data) + 1) if k == len(data) or data[k] & 0xC0 != 0x80]

    def piece(self, piece: str) -> bytes:
        counts = self.piece_counts(piece)
        if piece in ("'re", "'ve", "'ll"):
            counts[1] = 2  # a contraction that is not complete yet falls into two pieces
        return bytes([(b - a) & 255 for a, b in zip([0, *counts], counts)])

    def part(self, text: str) -> bytes:
        steps = b"".join(map(self.pieces.__getitem__, PIECES.findall(text)))
        for run in LONG_RUNS.finditer(text):  # at the end of a text, a whole run of white space is one piece
            whole, signed = self.piece_counts(run[0]), np.frombuffer(steps, np.int8).copy()
            change = whole[-1] - int(signed[run.start():run.end()].sum())
            signed[run.end() - 1] += change
            signed[run.end()] -= change
            steps = signed.tobytes()
        return steps

    def special_part(self, before: str, token: str) -> bytes:
        """While a special token is not complete, its characters are ordinary text."""
        tail = (PIECES.findall(before) or [""])[-1]
        steps = np.frombuffer(self.part(tail + token[:-1]), np.int8).astype(int)
        counts = [int(steps[:k].sum()) - (int(np.frombuffer(self.part(tail), np.int8).sum()) if tail else 0)
                  for k in range(len(tail) + 1, len(steps) + 1)] + [1]
        return bytes([(b - a) & 255 for a, b in zip([0, *counts], counts)])

    def segment(self, text: str) -> bytes:
        """The result of a text that holds no special token."""
        if SPACE_IN_RUN.search(text):
            return b"".join([self.plain[p] for p in PARTS.findall(text)])
        first, *rest = text.split(" ")
        return (self.plain[first] if first else b"") + b"".join(map(self.spaced.__getitem__, rest))

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if not any(s in text for s in self.special):
            return self.segment(text)
        out, at = [], 0
        for found in self.special_pattern.finditer(text):
            before = text[at:found.start()]
            out += [self.segment(before) if before else b"", self.special_part(before, found[0])]
            at = found.end()
        return b"".join([*out, self.segment(text[at:]) if at < len(text) else b""])


@lru_cache(maxsize=4)
def shared(kind: type[TokenIds] | type[PrefixCounts], path: str) -> TokenIds | PrefixCounts:
    """One encoder per worker process and tokenizer file, kept between tasks."""
    return kind(path)
