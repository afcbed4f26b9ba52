"""Subword ids of whole texts inside Python workers.

A tokenizer that drops white space gives a text the ids of its words in turn,
so each worker encodes a word once and then looks it up. Whether a tokenizer
works that way is tried when it is loaded; any other encodes whole texts.
"""

from __future__ import annotations

import hashlib
import os
import re
import struct
import tempfile
import zipfile
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

CACHED_WORDS = 500_000
# Small letters up to U+00FF, then marks other than the apostrophe.
_LETTERS = re.compile(r"([a-z\xdf-\xf6\xf8-\xff]+)([!-&(-/:-@\[-`{-~]*)")
_TRIED = ("The river, 12 stones (or so)!", "internationalization of  a\tb\nit's zzqxv...", "ÀB c'est")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder`` (default: TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def share(spark: SparkSession, path: str) -> Broadcast:
    """A vocabulary file (a few MB) for all workers."""
    ship_package(spark)
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Give the session's Python workers this package, so that what a worker
    has loaded (a vocabulary, its words) serves all tasks it runs."""
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    package = Path(__file__).parent.parent
    archive = os.path.join(tempfile.mkdtemp(prefix="parlour-package-"), "parlour.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for file in sorted(package.rglob("*.py")):
            out.write(file, file.relative_to(package.parent))
    context.addPyFile(archive)
    _shipped.add(context.applicationId)


class _WordIds(dict):
    """Word (bytes) -> its ids as little-endian unsigned 32-bit integers."""

    def __init__(self, encode, letters):
        super().__init__()
        self.encode, self.letters = encode, letters

    def __missing__(self, word: bytes) -> bytes:
        plain = word.decode()
        parts = self.letters and _LETTERS.fullmatch(plain)
        if parts and parts[2]:
            ids = self[parts[1].encode()] + self[parts[2].encode()]
        elif parts:
            ids = pack_ids([t.id for t in self.letters(plain)])
        else:
            ids = pack_ids(self.encode(plain))
        self[word] = ids
        return ids


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _byte_letters() -> dict[int, str]:
    """How byte-level vocabularies spell the small letters above U+007F."""
    from tokenizers.pre_tokenizers import ByteLevel
    spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
    return {c: spell(chr(c))[0][0] for c in range(0xDF, 0x100)}


class Subwords:
    """Encodes texts with one vocabulary file of the tokenizers library,
    without added special tokens, truncation or padding."""

    def __init__(self, blob: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.full = Tokenizer.from_str(blob)
        self.full.no_truncation()
        self.full.no_padding()
        self.size = self.full.get_vocab_size()
        plain = self._plain
        self.by_word = all(plain(t) == [i for w in t.split() for i in plain(w)] for t in _TRIED)
        self.any_case = all(plain(t) == plain(t.lower()) for t in _TRIED)
        spelled = _byte_letters()
        piece = self.full.model.tokenize

        def letters(word: str):
            return piece(word if word.isascii() else word.translate(spelled))

        words = ["the", "internationalization", "zzqxv", "über", "élève", "ßàíñ"]
        same = all(plain(w + "!") == [t.id for t in letters(w)] + plain("!") for w in words)
        self.words = _WordIds(plain, letters if same else None)

    def _plain(self, text: str) -> list[int]:
        return self.full.encode(text, add_special_tokens=False).ids

    def word(self, word: bytes) -> bytes:
        """Ids of one word, kept for the next time if words stand alone."""
        return self.words[word] if self.by_word else pack_ids(self._plain(word.decode()))

    def ids(self, text: str | None) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if not self.by_word:
            return pack_ids(self._plain(text))
        raw = text.encode()
        # Case may matter to special tokens and to combining accents.
        if self.any_case and not (b"<|" in raw or b"\xcc" in raw or b"\xcd" in raw):
            raw = raw.lower()
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        return b"".join(map(self.words.__getitem__, raw.split()))


_loaded: dict[str, Subwords] = {}


def load(blob: str) -> Subwords:
    """The worker's encoder for a vocabulary; loaded once in each process."""
    digest = hashlib.sha256(blob.encode()).hexdigest()
    if digest not in _loaded:
        _loaded[digest] = Subwords(blob)
    return _loaded[digest]
