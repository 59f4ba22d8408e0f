"""Run one corpus operator from Parquet to Parquet: `python -m thermotide.llm --help`."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from thermotide.llm.bpe import decode_documents, encode_documents, read_ranks
from thermotide.llm.decontamination import drop_contaminated, find_contamination
from thermotide.llm.fingerprints import compare_versions, fingerprint_documents
from thermotide.llm.language import identify_languages, keep_identified, train_languages
from thermotide.llm.licenses import scan_licenses
from thermotide.llm.lines import drop_repeated_lines, remove_repeated_lines
from thermotide.llm.main_text import extract_main_text
from thermotide.llm.repeats import remove_repeats
from thermotide.llm.secret_scan import redact_secrets, scan_secrets
from thermotide.llm.simhash import drop_near_duplicates, near_duplicate_groups
from thermotide.session import build_session

# Additional operator inputs, as option name -> (help text, loader for the given path).
_SECONDARY_INPUTS = {
    "benchmark": ("the test items, as Parquet", lambda read, path: read(path)),
    "labelled": (
        "texts with a lang, as Parquet",
        lambda read, path: train_languages(read(path)),
    ),
    "ranks": ("a local file of BPE ranks", lambda read, path: read_ranks(path)),
}

_OPERATORS: dict[Callable[..., DataFrame], str | None] = {
    extract_main_text: None,
    identify_languages: "labelled",
    keep_identified: "labelled",
    remove_repeated_lines: None,
    drop_repeated_lines: None,
    near_duplicate_groups: None,
    drop_near_duplicates: None,
    remove_repeats: None,
    find_contamination: "benchmark",
    drop_contaminated: "benchmark",
    scan_secrets: None,
    redact_secrets: None,
    scan_licenses: None,
    fingerprint_documents: None,
    compare_versions: None,
    encode_documents: "ranks",
    decode_documents: "ranks",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` and run the selected operator."""
    parser = argparse.ArgumentParser(prog="python -m thermotide.llm")
    subparsers = parser.add_subparsers(required=True, metavar="OPERATOR")
    for operator, secondary_input in _OPERATORS.items():
        name = operator.__name__.replace("_", "-")
        summary = operator.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(
            name, help=summary, description=operator.__doc__
        )
        subparser.add_argument(
            "--input", metavar="PATH", required=True, help="a Parquet table"
        )
        subparser.add_argument(
            "--output", metavar="PATH", required=True, help="a new folder"
        )
        if secondary_input:
            help_text = _SECONDARY_INPUTS[secondary_input][0]
            subparser.add_argument(
                f"--{secondary_input}", dest="path", required=True, help=help_text
            )
        subparser.set_defaults(operator=operator, needs=secondary_input)

    args = parser.parse_args(argv)
    read = build_session().read.parquet
    extra_args = (
        [_SECONDARY_INPUTS[args.needs][1](read, args.path)] if args.needs else []
    )
    args.operator(read(args.input), *extra_args).write.parquet(args.output)


if __name__ == "__main__":
    main()
