"""Command-line interface: `python -m lexloom <command> --help`, or the same arguments with spark-submit."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexloom.functions.porter import VARIANTS
from lexloom.functions.suffix_rules import LANGUAGES
from lexloom.functions.term_vectors import Positions
from lexloom.functions.tokens import ALPHABETS
from lexloom.index import combine, partitioned, restructure, segments
from lexloom.index.model import Index, IndexSpec
from lexloom.index.store import StoredIndex
from lexloom.jobs import indexing, inspection, retrieval
from lexloom.models import MODELS
from lexloom.models.expansion import EXPANSION_MODELS
from lexloom.operators.analysis import Analyzer, Stem, StemLanguage, Words
from lexloom.operators.feedback import Expansion
from lexloom.operators.ordering import DEFAULT_DEPTH
from lexloom.plans.catalog import all_plans
from lexloom.runtime.session import build_session
from lexloom.sources import lists, text_output
from lexloom.sources.items import DELIVERED_ITEM_SCHEMA
from lexloom.sources.parquet import read_corpus

Command = Callable[[SparkSession, argparse.Namespace], StoredIndex | None]

_INDEX_ARGS = {"index": {"help": "the index folder"}}
_INPUT_ARGS = {"input": {"help": "a Parquet table, or the root folder of the files"}}
_OUTPUT_ARGS = {"output": {"help": "a folder that does not exist yet"}}
_STOP_LIST_ARGS = {
    "--stop-lists": {
        "nargs": "+",
        "default": [],
        "metavar": "FILE",
        "help": "one word per line",
    }
}
_ANALYZER_ARGS = _STOP_LIST_ARGS | {
    "--alphabet": {"choices": list(ALPHABETS), "default": "ascii"},
    "--stemmer": {"choices": ["none", *VARIANTS, *LANGUAGES], "default": "porter"},
}
_BUILD_ARGS = _INPUT_ARGS | _INDEX_ARGS | _ANALYZER_ARGS
_BUILD_ARGS["--positions"] = {
    "type": int,
    "nargs": "?",
    "const": 1,
    "metavar": "BLOCK_SIZE",
    "help": "allow phrases",
}
_BUILD_ARGS["--max-position"] = {
    "type": int,
    "help": "later terms share this position; by default there is no limit",
}
_BUILD_ARGS["--direct"] = {"action": "store_true", "help": "allow query expansion"}
_COLUMN_ARGS = {
    "--id": {"default": "doc_id", "help": "a unique integer column"},
    "--meta": {"nargs": "*", "default": ["docno"]},
}
_FIELD_ARGS = {"--fields": {"nargs": "+", "required": True, "help": "the text columns"}}
_BLACKLIST_ARGS = {"--blacklist": {"metavar": "FILE", "help": "one docno per line"}}
_FILE_LIST_ARGS = {
    "file_list": {"help": "a text file of paths relative to the input folder"}
}
_META_WIDTH_ARGS = {
    "--meta-widths": {
        "type": json.loads,
        "help": 'cut metadata, as JSON such as {"url": 500}',
    }
}
_BATCH_ARGS = {
    "batch": {"help": "a name; a batch is added only once"},
    "--id": _COLUMN_ARGS["--id"],
    "--renumber": {
        "action": "store_true",
        "help": "let the index assign new ids, in the order of the old ones",
    },
}
_QUERY_ARGS = {
    "queries": {"help": "a Parquet table"},
    **_OUTPUT_ARGS,
    "--index": {"nargs": "+", "required": True, "help": "several are searched as one"},
    "--shift-ids": {
        "action": "store_true",
        "help": "for several indexes whose document ids overlap",
    },
    "--model": {"choices": list(MODELS), "default": "pl2"},
    "--parameters": {
        "type": json.loads,
        "default": {},
        "help": 'of the model, as JSON such as {"b": 0.4}',
    },
}
_RUN_ARGS = _QUERY_ARGS | {
    "--depth": {
        "type": int,
        "default": DEFAULT_DEPTH,
        "help": "hits per query; 0 for all",
    },
    "--keys": {
        "nargs": "*",
        "default": ["docno"],
        "help": "metadata to write with each hit",
    },
}
_EXPANSION_ARGS = {
    "--expansion-model": {"choices": list(EXPANSION_MODELS), "default": "bo1"},
    "--terms": {"type": int, "default": Expansion.n_terms},
}

_commands: list[tuple[Command, dict]] = []


def _register_command(arguments: dict) -> Callable[[Command], Command]:
    """Register the decorated function as a subcommand named after it, with the given arguments."""

    def register(handler: Command) -> Command:
        _commands.append((handler, arguments))
        return handler

    return register


def _stopped(
    spark: SparkSession, args: argparse.Namespace, analyzer: Analyzer
) -> Analyzer:
    if not args.stop_lists:
        return analyzer
    return lists.with_stop_lists(
        analyzer, spark.read.text(args.stop_lists), "value", args.index
    )


def _build_analyzer(spark: SparkSession, args: argparse.Namespace) -> Analyzer:
    stages = []
    if args.stemmer != "none":
        stages.append(
            Stem(args.stemmer)
            if args.stemmer in VARIANTS
            else StemLanguage(args.stemmer)
        )
    return _stopped(spark, args, Analyzer(Words(args.alphabet), stages))


def _build_index_spec(
    spark: SparkSession, args: argparse.Namespace, **spec_kwargs
) -> IndexSpec:
    positions = Positions(args.positions, args.max_position) if args.positions else None
    return IndexSpec(
        _build_analyzer(spark, args),
        positions=positions,
        direct=args.direct,
        **spec_kwargs,
    )


def _load_corpus_and_spec(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, IndexSpec]:
    return read_corpus(spark, args.input, args.id), _build_index_spec(
        spark, args, fields=args.fields, meta=args.meta
    )


def _load_blacklist(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    return (
        lists.blacklisted_docnos(lists.read_lines(spark, args.blacklist))
        if args.blacklist
        else None
    )


def _load_search_inputs(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[Index, DataFrame, str, partial]:
    """Return the index, queries, output path and scoring model."""
    indexes = [StoredIndex.load(spark, path) for path in args.index]
    index = (
        combine.federate_indexes(indexes, args.shift_ids)
        if len(indexes) > 1
        else indexes[0].open()
    )
    return (
        index,
        spark.read.parquet(args.queries),
        args.output,
        partial(MODELS[args.model], **args.parameters),
    )


def _build_expansion(args: argparse.Namespace) -> Expansion:
    return Expansion(EXPANSION_MODELS[args.expansion_model], args.terms)


@_register_command(_BUILD_ARGS | _COLUMN_ARGS | _FIELD_ARGS)
def index_table(spark, args):
    """Index a table of documents."""
    documents, spec = _load_corpus_and_spec(spark, args)
    return indexing.index_table(documents, args.index, spec, args.id)


@_register_command(
    _BUILD_ARGS
    | _COLUMN_ARGS
    | _FIELD_ARGS
    | {"--shards": {"type": int, "default": 26}}
)
def index_shards(spark, args):
    """Index a table as self-contained shards, partitioned by id range."""
    documents, spec = _load_corpus_and_spec(spark, args)
    partitioned.shard_by_range(
        indexing.tokenize_table(documents, spec, args.id), spec, args.index, args.shards
    )


@_register_command(_BUILD_ARGS | _COLUMN_ARGS | _FIELD_ARGS)
def index_pieces(spark, args):
    """Write a table's postings partitioned by term range; run 'finish' to complete the index."""
    documents, spec = _load_corpus_and_spec(spark, args)
    tokenized = indexing.tokenize_table(documents, spec, args.id)
    partitioned.write_pieces(tokenized, replace(spec, term_ids=True), args.index)


@_register_command(_INDEX_ARGS)
def finish(spark, args):
    """Turn the output of 'index-pieces' into a searchable index."""
    return partitioned.finalize_partitions(spark, args.index)


@_register_command(
    _FILE_LIST_ARGS | _INPUT_ARGS | _INDEX_ARGS | _STOP_LIST_ARGS | _META_WIDTH_ARGS
)
def index_chunks(spark, args):
    """Index listed chunk files of tagged stream items."""
    file_list = lists.read_lines(spark, args.file_list)
    analyzer = _stopped(spark, args, indexing.ITEM_ANALYZER)
    return indexing.index_chunk_files(
        file_list, args.input, args.index, analyzer, meta_widths=args.meta_widths
    )


@_register_command(_INPUT_ARGS | _INDEX_ARGS | _ANALYZER_ARGS | _META_WIDTH_ARGS)
def index_items(spark, args):
    """Index a table of decoded stream items, with entity types as fields."""
    items = read_corpus(spark, args.input, "item_no", DELIVERED_ITEM_SCHEMA)
    return indexing.index_items(
        items, args.index, _build_analyzer(spark, args), meta_widths=args.meta_widths
    )


@_register_command(_BUILD_ARGS | _COLUMN_ARGS)
def index_pages(spark, args):
    """Index a table of crawled pages with an 'html' column."""
    pages = read_corpus(spark, args.input, args.id).withColumn("doc_id", F.col(args.id))
    return indexing.index_pages(
        pages, args.index, _build_index_spec(spark, args, meta=args.meta)
    )


@_register_command(
    _BUILD_ARGS
    | {
        "--default-reader": {
            "choices": ["plain", "markup"],
            "help": "for files of unknown type",
        }
    }
)
def index_tree(spark, args):
    """Index a directory tree, one document per file."""
    return indexing.index_file_tree(
        spark,
        args.input,
        args.index,
        _build_index_spec(spark, args),
        args.default_reader,
    )


@_register_command(_BUILD_ARGS | _BLACKLIST_ARGS)
def index_xml(spark, args):
    """Index XML files of 'document' elements."""
    return indexing.index_xml_files(
        spark,
        args.input,
        args.index,
        _build_index_spec(spark, args),
        _load_blacklist(spark, args),
    )


@_register_command(_BUILD_ARGS | _BLACKLIST_ARGS)
def index_citations(spark, args):
    """Index large XML files of bibliographic citations."""
    return indexing.index_citation_files(
        spark,
        args.input,
        args.index,
        _build_index_spec(spark, args),
        _load_blacklist(spark, args),
    )


@_register_command(_RUN_ARGS)
def search(spark, args):
    """Run a table of queries (qid, query_text) and write the ranked results."""
    retrieval.batch_search(
        *_load_search_inputs(spark, args), args.depth or None, args.keys
    )


@_register_command(_RUN_ARGS)
def search_clauses(spark, args):
    """Run a table of structured query clauses and write the ranked results."""
    retrieval.clause_search(
        *_load_search_inputs(spark, args), args.depth or None, args.keys
    )


@_register_command(_RUN_ARGS | _EXPANSION_ARGS)
def search_with_feedback(spark, args):
    """Search with pseudo-relevance feedback and write the expanded queries and ranked results."""
    retrieval.feedback_search(
        *_load_search_inputs(spark, args),
        args.depth or None,
        args.keys,
        _build_expansion(args),
    )


@_register_command(_QUERY_ARGS | _EXPANSION_ARGS)
def enrich(spark, args):
    """Write the queries expanded with terms from another collection's index."""
    retrieval.enrich_queries(*_load_search_inputs(spark, args), _build_expansion(args))


@_register_command(
    {"inputs": {"nargs": "+", "help": "index folders, in the order of their new ids"}}
    | _OUTPUT_ARGS
)
def merge(spark, args):
    """Merge indexes into a new one."""
    return combine.merge_indexes(
        [StoredIndex.load(spark, path) for path in args.inputs], args.output
    )


@_register_command(_INPUT_ARGS | _INDEX_ARGS | _BATCH_ARGS)
def append(spark, args):
    """Add a table of new documents to an index as a new segment."""
    documents = read_corpus(spark, args.input, args.id)
    if args.renumber:
        return indexing.append_table(documents, args.index, args.batch, args.id)
    index = StoredIndex.load(spark, args.index)
    return segments.append_documents(
        index, indexing.tokenize_table(documents, index.spec, args.id), args.batch
    )


@_register_command(_INDEX_ARGS | {"--segments": {"type": int, "default": 24}})
def retain(spark, args):
    """Keep only the newest segments."""
    return segments.retain_newest(StoredIndex.load(spark, args.index), args.segments)


@_register_command(_INDEX_ARGS)
def consolidate(spark, args):
    """Compact all segments except the newest into one."""
    return segments.consolidate(StoredIndex.load(spark, args.index))


@_register_command(_INDEX_ARGS)
def add_direct(spark, args):
    """Add per-document term vectors to an index."""
    return restructure.add_direct_index(StoredIndex.load(spark, args.index))


@_register_command(_INDEX_ARGS | {"--keys": {"nargs": "+", "default": ["docno"]}})
def add_reverse_meta(spark, args):
    """Add a reverse lookup from metadata values to document ids."""
    return restructure.add_reverse_meta(StoredIndex.load(spark, args.index), args.keys)


@_register_command(
    _INDEX_ARGS
    | {"--ranges": {"type": int, "default": 26}, "--compression": {"default": "zstd"}}
)
def relayout(spark, args):
    """Repartition the postings into balanced term ranges."""
    return restructure.relayout_postings(
        StoredIndex.load(spark, args.index), args.ranges, args.compression
    )


@_register_command(
    _INDEX_ARGS
    | _OUTPUT_ARGS
    | {"--structures": {"nargs": "+", "default": text_output.STRUCTURES}}
)
def export(spark, args):
    """Dump an index as text files."""
    text_output.export_index(
        StoredIndex.load(spark, args.index).open(), args.output, args.structures
    )


@_register_command(
    _INDEX_ARGS
    | {"names": {"help": "qid and docno"}, "ranges": {"help": "qid, low and high"}}
    | _OUTPUT_ARGS
)
def inspect(spark, args):
    """Write the given documents' terms that fall in the given term ranges; both inputs are Parquet tables."""
    docnos, term_ranges = map(spark.read.parquet, (args.names, args.ranges))
    inspection.inspect_documents(spark, args.index, docnos, term_ranges).write.parquet(
        args.output
    )


@_register_command(_INDEX_ARGS)
def stats(spark, args):
    """Print index statistics."""
    return StoredIndex.load(spark, args.index)


@_register_command(_INDEX_ARGS)
def superseded(spark, args):
    """List the folders that can be deleted because only earlier index versions use them."""
    for path in segments.superseded_folders(StoredIndex.load(spark, args.index)):
        print(path)


@_register_command(
    {"name": {"choices": sorted(all_plans()), "metavar": "name"}, "data_dir": {}}
    | _OUTPUT_ARGS
)
def plan(spark, args):
    """Run a predefined plan on a folder of input tables and write the result as Parquet."""
    all_plans()[args.name](spark, args.data_dir).write.parquet(args.output)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. Commands that modify an index print its statistics as JSON."""
    parser = argparse.ArgumentParser(
        "lexloom", description="Index and search text collections with Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arguments in _commands:
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for name, options in arguments.items():
            subparser.add_argument(name, **options)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("lexloom").setLevel(logging.INFO)
    if index := args.run(spark or build_session(), args):
        print(
            json.dumps(
                asdict(index.stats)
                | {
                    "n_terms": index.lexicon().count(),
                    "n_segments": len(index.segments),
                }
            )
        )
