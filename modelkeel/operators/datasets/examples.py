"""Token sequences of bounded length for fine-tuning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelkeel.functions.columns import ColumnOrName, alias_sql_exprs
from modelkeel.functions.text import Tokenizer, token_windows, words
from modelkeel.operators.core.frames import with_columns_evaluated_once
from modelkeel.operators.core.ordering import with_position

PAD_TOKEN = "<pad>"


def pad_or_truncate(
    tokens: ColumnOrName, length: int, pad_token: str | int = PAD_TOKEN
) -> Column:
    """Truncate or right-pad the tokens to exactly ``length``."""
    return F.slice(
        F.concat(tokens, F.array_repeat(F.lit(pad_token), length)), 1, length
    )


def build_generation_examples(
    df: DataFrame,
    text_col: str,
    target_col: str,
    length: int,
    tokenize: Tokenizer = words,
    pad_token: str | int = PAD_TOKEN,
) -> DataFrame:
    """Replace text and target with concatenated ``tokens`` and their counts after truncation."""
    tokenized_df = with_columns_evaluated_once(
        df, _text=tokenize(F.col(text_col)), _target=tokenize(F.col(target_col))
    )
    return tokenized_df.select(
        *df.drop(text_col, target_col).columns,
        pad_or_truncate(F.concat("_text", "_target"), length, pad_token).alias(
            "tokens"
        ),
        *alias_sql_exprs(
            token_count=f"least(size(_text) + size(_target), {length})",
            prompt_count=f"least(size(_text), {length})",
            truncated=f"size(_text) + size(_target) > {length}",
        ),
    )


def assign_class_ids(df: DataFrame, label_col: str) -> DataFrame:
    """Return the distinct non-null labels, with a 0-based ``class_id`` in ascending label order."""
    labels_df = df.select(label_col).dropna().distinct()
    return with_position(labels_df, [], [label_col], "class_id").drop("group_size")


def classification_examples(
    df: DataFrame,
    text_col: str,
    length: int,
    tokenize: Tokenizer = words,
    pad_token: str | int = PAD_TOKEN,
) -> DataFrame:
    """Replace the text column with one row per padded window of ``tokens``, without truncating."""
    passthrough_cols = df.drop(text_col).columns
    windows_df = with_columns_evaluated_once(
        df, _text=tokenize(F.col(text_col))
    ).select(
        *passthrough_cols,
        F.posexplode(token_windows("_text", length, 0)).alias("window_no", "window"),
    )
    return windows_df.select(
        *passthrough_cols,
        "window_no",
        pad_or_truncate("window.tokens", length, pad_token).alias("tokens"),
        F.size("window.tokens").alias("token_count"),
    )


def build_tagging_examples(
    df: DataFrame, text_col: str, tags_col: str, length: int
) -> DataFrame:
    """Replace space-separated words and tags with windows of ``tokens`` and ``labels``.

    ``is_aligned`` is true when there is one tag per word. A misaligned record is kept as a single
    row with no windows.
    """
    tokenized_df = with_columns_evaluated_once(
        df, word=words(text_col), tag=words(tags_col)
    )
    word_tag_pairs = F.expr("if(size(word) = size(tag), arrays_zip(word, tag), NULL)")
    passthrough_cols = df.drop(text_col, tags_col).columns
    windows_df = with_columns_evaluated_once(tokenized_df, pairs=word_tag_pairs).select(
        *passthrough_cols,
        F.posexplode_outer(token_windows("pairs", length, 0)).alias(
            "window_no", "window"
        ),
    )
    return windows_df.select(
        *passthrough_cols,
        F.isnotnull("window").alias("is_aligned"),
        F.zeroifnull("window_no").alias("window_no"),
        pad_or_truncate("window.tokens.word", length).alias("tokens"),
        pad_or_truncate("window.tokens.tag", length).alias("labels"),
    )


def build_answer_windows(
    df: DataFrame,
    context_col: str,
    answer_col: str,
    size: int = 384,
    overlap: int = 128,
    tokenize: Tokenizer = words,
) -> DataFrame:
    """Replace the context and answer columns with one row per sliding window over the context.

    ``answer_start`` and ``answer_end`` are the window-relative token offsets of the answer's first
    occurrence in the context. Both are null unless the window contains the entire span.
    """
    tokenized_df = with_columns_evaluated_once(
        df, _context=tokenize(F.col(context_col)), _answer=tokenize(F.col(answer_col))
    )
    matches_sql = """transform(_context, (token, i) ->
        token = _answer[0] AND slice(_context, i + 1, size(_answer)) = _answer)"""
    first_match_sql = f"if(size(_answer) > 0, int(nullif(array_position({matches_sql}, true), 0)) - 1, NULL)"
    passthrough_cols = df.drop(context_col, answer_col).columns
    windows_df = with_columns_evaluated_once(
        tokenized_df, _first=F.expr(first_match_sql), _length=F.size("_answer")
    ).select(
        *passthrough_cols,
        "_first",
        "_length",
        F.posexplode(token_windows("_context", size, overlap)).alias(
            "window_no", "window"
        ),
    )
    contains_answer_sql = (
        f"_first >= window.start AND _first + _length <= window.start + {size}"
    )
    return windows_df.select(
        *passthrough_cols,
        "window_no",
        *alias_sql_exprs(
            start_token="window.start",
            tokens="window.tokens",
            answer_start=f"if({contains_answer_sql}, _first - window.start, NULL)",
            answer_end=f"if({contains_answer_sql}, _first - window.start + _length - 1, NULL)",
        ),
    )
