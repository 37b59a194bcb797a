"""Streaming byte-level BPE encoding and decoding, with memory use independent of text length."""

from stockwright.llm.bpe.operators import decode_tokens, encode_texts
from stockwright.llm.bpe.vocabulary import Vocabulary, load_vocabulary

__all__ = ["Vocabulary", "decode_tokens", "encode_texts", "load_vocabulary"]
