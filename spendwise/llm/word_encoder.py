"""Whole-text encoding with the ``tokenizers`` library that encodes each word form once.

Byte-pair merges never cross the white space in front of a word, so the ids of
a text are the ids of its words, one after the other. Most words of a corpus
repeat; a process keeps the ids of the words that it has met. A new word is cut as the tokenizer
file says, and only pieces that are new too go to the library's byte-pair model. That leaves out the
library's bookkeeping of offsets, which takes most of its time.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache
from operator import attrgetter

import numpy as np
import regex

#: Word forms remembered by one worker process (about 200 bytes each).
REMEMBERED_WORDS = 600_000
#: Texts whose words are looked up together.
TEXTS_AT_ONCE = 256
TOKEN_ID = attrgetter("id")
#: Signs that are a piece of their own behind a word of letters.
END_SIGNS = frozenset(".,;:!?")
SPACE_RUN = re.compile(r"\s \s")
SAFE_CUT = re.compile(r"(?<=\S) | (?=\S)")
#: How byte-level tokenizers cut a text unless their file has a pattern of its own.
BYTE_LEVEL_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_letters() -> str:
    """The letter that byte-level vocabularies write each byte with; printable ones stand for themselves."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return "".join(chr(byte if byte in printable else next(others)) for byte in range(256))


class WordEncoder:
    """Encodes texts exactly as ``Tokenizer.encode(text, add_special_tokens=False)`` does.

    Works for tokenizers whose pre-tokenizer either puts one leading space
    into the word behind it (byte-level BPE) or drops white space (BPE with
    word ends). Texts that hold the string of an added token go to the
    library whole, since such tokens may take white space with them.
    """

    def __init__(self, path: str, remembered_words: int = REMEMBERED_WORDS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.remembered_words = remembered_words
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.vocabulary_size = max(vocabulary.values()) + 1
        self.ends_words = any(token.endswith("</w>") for token in vocabulary)
        with open(path, encoding="utf-8") as file:
            steps = json.load(file)["pre_tokenizer"].get("pretokenizers", [])
        own = [step["pattern"]["Regex"] for step in steps if step["type"] == "Split"]
        self.pieces = regex.compile(own[0] if own else BYTE_LEVEL_PIECES)
        self.letters = byte_letters()
        added = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(added)) if added else None
        self.end_signs = {sign: self._ids(sign) for sign in END_SIGNS}
        self.known: dict[str | bytes, bytes] = {}
        self.known_pieces: dict[str, bytes] = {}
        #: Words whose letters become marks when normalized; a mark and a sign behind it are one piece.
        self.uneven: set[str] = set()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of every text, as unsigned 32-bit integers."""
        out: list[np.ndarray] = []
        for i in range(0, len(texts), TEXTS_AT_ONCE):
            out += self._encode_some(texts[i:i + TEXTS_AT_ONCE])
        return out

    def _encode_some(self, texts: list[str]) -> list[np.ndarray]:
        whole = {i for i, text in enumerate(texts) if self.added and self.added.search(text)}
        words = [[] if i in whole else self._words(text) for i, text in enumerate(texts)]
        used = set().union(*words)
        if len(self.known) + len(self.known_pieces) > self.remembered_words:
            # Frequent words are among those of any few texts, so they stay.
            self.known = {word: self.known[word] for word in used.intersection(self.known)}
            self.known_pieces.clear()
            self.uneven.intersection_update(self.known)
        self._learn(used.difference(self.known))
        out = [np.frombuffer(b"".join(map(self.known.__getitem__, row)), np.uint32)
               for row in words]
        for i in whole:
            ids = self.tokenizer.encode(texts[i], add_special_tokens=False).ids
            out[i] = np.array(ids, np.uint32)
        return out

    def _words(self, text: str) -> list[str | bytes]:
        if self.ends_words:
            return text.replace("\n", " ").split(" ")
        # A space between two white spaces belongs to their run, so the text isn't cut there.
        first, *rest = SAFE_CUT.split(text) if SPACE_RUN.search(text) else text.split(" ")
        # Only the first word has no space in front; as bytes, it can't be taken for another.
        return [first.encode(), *rest]

    def _learn(self, words: set[str | bytes]) -> None:
        texts = [word for word in words if type(word) is str]
        ended = [word for word in texts if word[-1:] in END_SIGNS and word[:-1].isalpha()]
        plain = {word for word in texts if word.isalpha()}
        plain.update(word[:-1] for word in ended if word[:-1] not in self.known)
        self._learn_plain(list(plain))
        self.known.update((word, self.known[word[:-1]] + self.end_signs[word[-1]])
                          for word in ended if word[:-1] not in self.uneven)
        for word in words.difference(self.known):
            self.known[word] = self._encode_word(word)

    def _learn_plain(self, plain: list[str]) -> None:
        """Words of letters are one piece each, and are prepared all at once."""
        if self.ends_words:
            texts = self.tokenizer.normalizer.normalize_str(" ".join(plain)).split(" ")
        else:
            texts = [" " + word for word in plain]
        for word, text, written in zip(plain, texts, self._written(texts)):
            if text.strip(" ").isalpha():
                self.known[word] = self._ids(written)
            else:
                self.uneven.add(word)
                self.known[word] = self._encode_word(word)

    def _encode_word(self, word: str | bytes) -> bytes:
        if self.ends_words:
            # Of ASCII texts, the file's normalizer changes only case and white space, which is dropped.
            text = word.lower() if word.isascii() else self.tokenizer.normalizer.normalize_str(word)
        else:
            text = word.decode() if type(word) is bytes else " " + word
        ids = []
        for piece in self.pieces.findall(text):
            found = self.known_pieces.get(piece)
            if found is None:
                written = piece.encode().decode("latin-1").translate(self.letters)
                found = self.known_pieces[piece] = self._ids(written)
            ids.append(found)
        return b"".join(ids)

    def _written(self, pieces: list[str]) -> list[str]:
        """Pieces without line breaks as the vocabulary writes them."""
        return "\n".join(pieces).encode().decode("latin-1").translate(self.letters).split(self.letters[10])

    def _ids(self, written: str) -> bytes:
        return array("I", map(TOKEN_ID, self.model.tokenize(written))).tobytes()


@lru_cache(maxsize=2)
def word_encoder(path: str, remembered_words: int = REMEMBERED_WORDS) -> WordEncoder:
    """The encoder of a tokenizer file, one for each worker process."""
    return WordEncoder(path, remembered_words)
