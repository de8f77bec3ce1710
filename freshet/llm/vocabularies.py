"""Locate the vocabulary files of public tokenizers and broadcast them to executors."""

import os
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession

MAX_FILE_BYTES = 2**26


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer[T](
    spark: SparkSession, path: str, loader: Callable[[str], T]
) -> Callable[[], T]:
    """Broadcast a tokenizer file, so that executors don't need a local copy.

    Returns a function that tasks call to get the tokenizer. Each Python worker builds it once, by
    calling ``loader`` on the file's text, and caches it in the broadcast value for later tasks.
    """
    if (size := os.path.getsize(path)) > MAX_FILE_BYTES:
        raise ValueError(f"{path} has {size} bytes, too many for a vocabulary")
    broadcast_var = spark.sparkContext.broadcast(
        {"text": Path(path).read_text(encoding="utf-8")}
    )

    def get_tokenizer():
        if "loaded" not in broadcast_var.value:
            broadcast_var.value["loaded"] = loader(broadcast_var.value["text"])
        return broadcast_var.value["loaded"]

    return get_tokenizer
