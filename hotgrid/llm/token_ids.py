"""Token ids of whole texts, with each distinct piece of text encoded once per worker.

Byte-pair encoding never merges across the pieces that a tokenizer's own split
pattern cuts, so encoding a text equals joining the encodings of its pieces.
Words repeat so often that most pieces are dictionary hits, which is several
times faster than encoding the texts themselves.

The patterns below cut like the tokenizers do, for texts of ASCII and accented
Latin characters. Any other text, and one that may hold a special token, is
encoded as a whole, so every text gets exactly the tokenizer's own ids.
"""

from __future__ import annotations

import os
import re
from array import array

import numpy as np
from tokenizers import Tokenizer

from hotgrid.llm.words import keep_between_tasks

MAX_CACHED_PIECES = 1_000_000

LETTERS, DIGITS, OTHER = r"[^\W\d_]", r"\d", r"(?:[^\s\w]|_)"
CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"

# Per vocabulary: the split pattern, and whether the tokenizer lower-cases first.
SPLITS = {
    "byte_bpe_50k.json": (rf"{CONTRACTIONS}| ?{LETTERS}+| ?{DIGITS}+| ?{OTHER}+|\s+(?!\S)|\s+", False),
    "word_bpe_49k.json": (rf"{CONTRACTIONS}|{LETTERS}+|{DIGITS}|{OTHER}+", True),
}

# Where Python's character classes and the tokenizers' may differ, or a special token may stand.
NOT_PLAIN = re.compile(r"[^\x00-\x1b\x20-\x7fÀ-įı-ɏ]|<\|")


class TextEncoder:
    """Encodes texts with the vocabulary `name` from `folder`, without adding special tokens."""

    def __init__(self, folder: str, name: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a Spark task has one core
        self.tokenizer = Tokenizer.from_file(os.path.join(folder, name))
        pattern, self.lower = SPLITS[name]
        self.pieces = re.compile(pattern)
        self.code = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"  # two bytes an id where they fit
        self.known: dict[str, bytes] = {}
        keep_between_tasks(self.known)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text as unsigned integers of 16 or 32 bits; none for a null or empty text."""
        if len(self.known) > MAX_CACHED_PIECES:
            self.known.clear()
        cut = [None if not t or NOT_PLAIN.search(t) else self.pieces.findall(t.lower() if self.lower else t) for t in texts]
        new = list({p for pieces in cut if pieces for p in pieces if p not in self.known})
        for piece, encoding in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
            self.known[piece] = array(self.code, encoding.ids).tobytes()
        out = []
        for text, pieces in zip(texts, cut, strict=True):
            if pieces is not None:
                out.append(np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), dtype=self.code))
            else:
                ids = self.tokenizer.encode(text, add_special_tokens=False).ids if text else []
                out.append(np.array(ids, dtype=self.code))
        return out


_ENCODERS: dict[tuple[str, str], TextEncoder] = {}


def worker_encoder(folder: str | None, name: str) -> TextEncoder:
    """This worker process's encoder, kept between tasks; `folder` defaults to TOKENIZER_DIR."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    if (folder, name) not in _ENCODERS:
        _ENCODERS[folder, name] = TextEncoder(folder, name)
    return _ENCODERS[folder, name]
