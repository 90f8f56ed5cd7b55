"""Token ids of texts, encoded inside Spark tasks with local vocabulary files.

``WordwiseEncoder`` uses the tokenizers library and encodes each distinct word
once: byte-level vocabularies never merge across the point where a word ends
and white space or a comma follows, so the ids of a text are the ids of its
words in a row. ``RankEncoder`` uses the tiktoken library on whole texts, long
ones cut at the same kind of point.
"""

from __future__ import annotations

import array
import base64
import functools
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

# Words kept with their ids per Python worker, about 100 MB; the memory is
# emptied when full and fills again with the words then in use.
MEMO_WORDS = 400_000
# Words longer than this rarely repeat and are not kept.
MEMO_WORD_CHARS = 64

# Optional white space and then a word, up to a point where no token can go on.
# \x1c to \x1f are white space to Python only, hence the exceptions.
_WORD = re.compile(r"[^\S\x1c-\x1f]*(?:[^\W_]+(?=[,.\s])|[\S\x1c-\x1f]+)|[^\S\x1c-\x1f]+")

# How the ranks of this vocabulary family split text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Longer texts are encoded in pieces of about this many characters.
PIECE_CHARS = 1 << 18
_SAFE_CUT = re.compile(r"(?<=[^\s])(?=[ \n])")
# White space in a row is one unit of the split but for its last character, if a
# word follows. The split pattern cannot match very long ones, so these are units here.
_LONG_SPACE = re.compile(r"([^\S\x1c-\x1f]{10000,})(?![^\S\x1c-\x1f])")


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else one from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {b: chr(b) if b in printable else chr(next(others)) for b in range(256)}


class WordwiseEncoder(dict):
    """Maps a word to its ids as little-endian unsigned 32-bit integers, encoding it when first asked."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.letters = _byte_letters()

    def __missing__(self, word: str) -> bytes:
        if word[word[0] == " ":].isalpha():  # one unit of the split, so the merges alone decide
            spelled = word.encode().decode("latin-1").translate(self.letters)
            ids = [t.id for t in self.tokenizer.model.tokenize(spelled)]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        found = array.array("I", ids).tobytes()
        if len(word) <= MEMO_WORD_CHARS:
            if len(self) >= MEMO_WORDS:
                self.clear()
            self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        """Ids of a whole text."""
        return b"".join(map(self.__getitem__, _WORD.findall(text)))


@functools.lru_cache(maxsize=2)
def wordwise_encoder(path: str) -> WordwiseEncoder:
    """The encoder of a tokenizers file, kept for the life of the Python worker."""
    return WordwiseEncoder(path)


class RankEncoder:
    """Byte-level BPE from a file of base64 byte strings and their ranks."""

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.spaces = tiktoken.Encoding("spaces", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> Iterator:
        """Arrays of ids, one for each piece of the text."""
        at = 0
        for space in _LONG_SPACE.finditer(text):
            yield from self._words(text[at:space.start()])
            at = space.end() - (space.end() < len(text))
            yield self.spaces.encode_to_numpy(text[space.start():at], disallowed_special=())
        yield from self._words(text[at:])

    def _words(self, text: str) -> Iterator:
        for piece in pieces(text):
            yield self.encoding.encode_to_numpy(piece, disallowed_special=())

    def decode(self, ids) -> bytes:
        """The bytes that ids stand for, which need not be whole characters."""
        return self.encoding.decode_bytes(ids.tolist())


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """``text`` in pieces of at least ``size`` characters, each ending where a word ends before a space or line break."""
    start = 0
    while len(text) - start > size:
        end = _SAFE_CUT.search(text, start + size)
        if not end:
            break
        yield text[start:end.start()]
        start = end.start()
    yield text[start:]


@functools.lru_cache(maxsize=2)
def rank_encoder(path: str) -> RankEncoder:
    """The encoder of a rank file, kept for the life of the Python worker."""
    return RankEncoder(path)


def rank_round_trip(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and decode its ids again.

    Returns ``id_col``, n_tokens, ids_sha256 (of the ids as little-endian
    unsigned 32-bit integers) and decoded_sha256 (of the decoded bytes), one
    row per input row. A null text counts as empty; other columns are left out.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = rank_encoder(rank_file)
        for batch in batches:
            out = []
            for text in batch.column(1):
                n, ids_hash, text_hash = 0, hashlib.sha256(), hashlib.sha256()
                for ids in encoder.encode(text.as_py() or ""):
                    n += len(ids)
                    ids_hash.update(ids.astype("<u4", copy=False).tobytes())
                    text_hash.update(encoder.decode(ids))
                out.append((n, ids_hash.hexdigest(), text_hash.hexdigest()))
            counts, hashes, decoded = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(hashes, pa.string()),
                 pa.array(decoded, pa.string())], [id_col, "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
