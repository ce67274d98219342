"""Count tokens with a Hugging Face tokenizer."""

from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column
from tokenizers import Tokenizer

from playtally.llm.batches import map_texts


def token_count(text: Column, tokenizer_file: str) -> Column:
    """Count tokens using a ``tokenizers`` JSON file, read on the driver and shipped to executors.

    Null yields 0. Special token strings in the input are tokenized as ordinary text.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def make_token_counter() -> Callable:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return lambda texts: [
            len(
                tokenizer.encode(
                    text_bytes.decode(errors="replace"), add_special_tokens=False
                )
            )
            for text_bytes in texts
        ]

    return map_texts(text, make_token_counter, "long")
