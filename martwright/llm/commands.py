"""Run one corpus operator as a job: read a Parquet table and write the result to a new directory."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from martwright.llm import (
    byte_pairs,
    fingerprints,
    hamming_search,
    lines,
    near_duplicates,
    packing,
    pseudonyms,
    quality,
    substrings,
    token_counts,
)
from martwright.llm.corpus import stored
from martwright.llm.queries import NUM_NEIGHBOURS, SECRET_SETTING, update_char_counts
from martwright.operators.sizes import spread
from martwright.scratch import cleanup_scratch_dirs
from martwright.session import build_session
from martwright.sources.files import FileSystem


def filter_quality(
    docs: DataFrame, labels: str, threshold: float = quality.THRESHOLD
) -> DataFrame:
    """Filter documents with a quality model trained on the labels, a Parquet table of doc_id and quality."""
    return quality.filter_by_quality(
        docs,
        quality.fit_quality_model(docs, docs.sparkSession.read.parquet(labels)),
        threshold,
    )


def dedup_lines(docs: DataFrame, max_edits: int = lines.MAX_EDITS) -> DataFrame:
    """Remove lines within the maximum edit distance of an earlier line."""
    return update_char_counts(lines.drop_repeated_lines(docs, max_edits))


def dedup_documents(
    docs: DataFrame,
    shingle_words: int = near_duplicates.SHINGLE_WORDS,
    max_distance: int = near_duplicates.MAX_DISTANCE,
) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs, shingle_words, max_distance)


def dedup_substrings(
    docs: DataFrame, window: int = substrings.WINDOW_WORDS
) -> DataFrame:
    """Remove long word sequences that duplicate earlier text, and write the remaining text and removed spans."""
    return substrings.remove_repeated_substrings(docs, window)


def pseudonymise(docs: DataFrame) -> DataFrame:
    """Replace personal data with pseudonyms, using the session's secret as the key."""
    return update_char_counts(
        pseudonyms.pseudonymise(docs, _get_secret(docs.sparkSession))
    )


def restore(docs: DataFrame) -> DataFrame:
    """Restore personal data from pseudonyms, using the session's secret as the key."""
    return update_char_counts(pseudonyms.restore(docs, _get_secret(docs.sparkSession)))


def pack(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int = packing.SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize documents and pack their token ids into training sequences."""
    pieces = packing.tokenize_and_split(docs, tokenizer, end_id, capacity)
    return packing.assemble_sequences(packing.pack_pieces(pieces, capacity))


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Count each document's bytes and tokens."""
    return token_counts.count_tokens(docs, tokenizer)


def encode(docs: DataFrame, ranks: str) -> DataFrame:
    """Write each document's byte-level BPE ids and their offsets."""
    return byte_pairs.encode(docs, ranks)


def decode(tokens: DataFrame, ranks: str) -> DataFrame:
    """Convert the output of encode back to bytes."""
    return byte_pairs.decode(tokens, ranks)


def fingerprint(docs: DataFrame, radius: int = fingerprints.RADIUS) -> DataFrame:
    """Write each document's fingerprint and its number of neighbours within the Hamming radius."""
    return fingerprints.count_neighbours(
        stored(fingerprints.fingerprint_documents(docs), "fingerprints"), radius
    )


def search(
    codes: DataFrame, queries: str, neighbours: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Find each query's nearest neighbours by Hamming distance; both tables have an id and a binary code."""
    return hamming_search.find_nearest_codes(
        codes, codes.sparkSession.read.parquet(queries), neighbours
    )


JOBS = (
    filter_quality,
    dedup_lines,
    dedup_documents,
    dedup_substrings,
    pseudonymise,
    restore,
    pack,
    count_tokens,
    encode,
    decode,
    fingerprint,
    search,
)


def _get_secret(spark: SparkSession) -> str:
    if secret := spark.conf.get(SECRET_SETTING, None):
        return secret
    raise SystemExit(f"set {SECRET_SETTING} to the secret of the pseudonyms")


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing the job's parameters as options."""
    parser = argparse.ArgumentParser(
        prog="martwright.llm.commands", description=__doc__
    )
    commands = parser.add_subparsers(title="commands", metavar="COMMAND", required=True)
    for job in JOBS:
        command = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        command.add_argument("table", help="the Parquet table to read")
        command.add_argument("output", help="a new folder for the result")
        _, *options = inspect.signature(job, eval_str=True).parameters.values()
        for option in options:
            optional_kwargs = {
                "default": option.default,
                "help": "default: %(default)s",
            }
            kwargs = (
                {"required": True}
                if option.default is option.empty
                else optional_kwargs
            )
            command.add_argument(
                f"--{option.name.replace('_', '-')}", type=option.annotation, **kwargs
            )
        command.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. A caller that passes ``spark`` is responsible for cleaning up its scratch directories."""
    options = vars(build_parser().parse_args(argv))
    job, input_path, output_path = map(options.pop, ("job", "table", "output"))
    session = spark or build_session(job.__name__)
    try:
        # Fail fast: most of a job's work runs before Spark's writer checks the output path.
        if FileSystem(session, output_path).exists(output_path):
            raise SystemExit(f"{output_path} exists already")
        job(spread(session.read.parquet(input_path)), **options).write.parquet(
            output_path
        )
    finally:
        if spark is None:
            cleanup_scratch_dirs(session)


if __name__ == "__main__":
    main()
