"""Text tokenization with the `tokenizers` library."""

import re
from array import array
from string import punctuation

from tokenizers import Tokenizer

MAX_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_LENGTH = 40
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PLAIN_WORD = re.compile(f"([{_LATIN_LETTERS}]+)([{re.escape(punctuation)}]*)")
_PROBE_TEXT = f"  It's 42,\tÉtés...\r\n\n(x_y) 東京 é {_LATIN_LETTERS}{punctuation} camelCase end "


class TextEncoder:
    """Encodes a full text as token ids, without special tokens, padding or truncation.

    A tokenizer spends most of its time normalising and splitting the same words repeatedly. If a
    probe text shows that it encodes each word independently, token ids are cached per word.
    """

    def __init__(self, tokenizer_path: str, end_id: int):
        tokenizer = Tokenizer.from_file(tokenizer_path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.id_type = (
            "H" if max(end_id, *tokenizer.get_vocab().values()) < 2**16 else "I"
        )
        self._end = array(self.id_type, [end_id]).tobytes()
        self._words = _WordIdCache(tokenizer, self.id_type)
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self.is_by_word = all(
            re.fullmatch(r"[<\[]\S*[^\W_]\S*", token) for token in added_tokens
        ) and (
            self._words.joined(_PROBE_TEXT.encode())
            == self._words.encoded_whole(_PROBE_TEXT)
        )

    def encode(self, text: bytes) -> bytes:
        """Return a UTF-8 text's token ids followed by the end id, packed as native `id_type` integers."""
        if self.is_by_word:
            return self._words.joined(text) + self._end
        return self._words.encoded_whole(text.decode(errors="replace")) + self._end


class _WordIdCache(dict):
    """Token id cache for the first `MAX_CACHED_WORDS` distinct words, which cover the common ones."""

    def __init__(self, tokenizer: Tokenizer, id_type: str):
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._id_type = id_type
        self._spelling = [
            self._spelt_for_model(chr(code_point)) for code_point in range(256)
        ]

    def joined(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))

    def encoded_whole(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return array(self._id_type, ids).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        if not (word_match := _PLAIN_WORD.fullmatch(text)):
            ids = self.encoded_whole(text)
        elif punctuation_length := len(word_match[2]):
            ids = self[word[:-punctuation_length]] + self[word[-punctuation_length:]]
        else:
            tokens = self._model.tokenize(text.translate(self._spelling))
            ids = array(self._id_type, [token.id for token in tokens]).tobytes()
        if len(self) < MAX_CACHED_WORDS and len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids

    def _spelt_for_model(self, char: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        char = normalizer.normalize_str(char) if normalizer is not None else char
        if pre_tokenizer is None:
            return char
        return "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(char))
