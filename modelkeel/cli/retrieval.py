"""CLI commands for chunking, indexing and searching documents."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession

from modelkeel.cli import options
from modelkeel.cli.options import CommandHandler
from modelkeel.functions.columns import alias_columns
from modelkeel.functions.hyperplanes import LshConfig
from modelkeel.functions.vectors import is_valid_vector
from modelkeel.jobs import cited_answers, indexing, neighbors, qa_generation
from modelkeel.operators.retrieval.chunks import ChunkingSettings, LinkSettings
from modelkeel.sources.files import read_files
from modelkeel.sources.tables import read_table


def chunk_documents(parser: ArgumentParser) -> CommandHandler:
    """Split a directory of documents into chunks with titles."""
    _add_document_args(parser)
    parser.add_argument(
        "--base-url", default="", help="put before each path to make its link"
    )
    parser.add_argument(
        "--rewrite", nargs=2, help="pattern and replacement to apply to each link"
    )

    def run(spark: SparkSession, args: Namespace) -> None:
        link_settings = LinkSettings(args.base_url, args.rewrite)
        indexing.chunk_folder(
            spark,
            args.input,
            args.output,
            link_settings,
            args.pattern,
            _build_chunking(args),
        )

    return run


def refresh_index(parser: ArgumentParser) -> CommandHandler:
    """Create or update a vector index from a directory of documents."""
    _add_document_args(parser)
    options.add_model_args(parser, "embedder")
    return lambda spark, args: indexing.refresh_index(
        read_files(spark, args.input, args.pattern),
        args.output,
        args.embedder,
        _build_chunking(args),
    )


def search_index(parser: ArgumentParser) -> CommandHandler:
    """Retrieve the top-k chunks for each question, for use as prompt context."""
    options.add_table_args(parser, "table with query_id and question columns", "jsonl")
    options.add_model_args(parser, "embedder")
    parser.add_argument("--index", required=True, help="the output of refresh-index")
    parser.add_argument("--top", type=int, default=3, help="chunks per question")
    parser.add_argument("--exact", action="store_true", help="compare with every chunk")
    return lambda spark, args: indexing.search_index(
        options.table(spark, args),
        args.index,
        args.output,
        args.embedder,
        args.top,
        args.exact,
    )


def index_vectors(parser: ArgumentParser) -> CommandHandler:
    """Build an LSH index of a table's valid vectors, grouped into independently searched scopes."""
    _add_vector_args(parser)
    parser.add_argument(
        "--dimensions", type=int, required=True, help="values in a usable vector"
    )
    parser.add_argument("--by", nargs="+", default=[], help="columns that name a scope")
    parser.add_argument(
        "--tables", type=int, default=16, help="more take space and save probes"
    )

    def run(spark: SparkSession, args: Namespace) -> None:
        valid_df = _read_vectors(spark, args, *args.by).filter(
            is_valid_vector("vector", args.dimensions)
        )
        neighbors.write_index(valid_df, args.output, args.by, LshConfig(args.tables))

    return run


def index_cells(parser: ArgumentParser) -> CommandHandler:
    """Build an IVF index by clustering a table's valid vectors into k-means cells."""
    _add_vector_args(parser)
    parser.add_argument(
        "--dimensions", type=int, required=True, help="values in a usable vector"
    )
    return lambda spark, args: neighbors.write_cell_index(
        _read_vectors(spark, args).filter(is_valid_vector("vector", args.dimensions)),
        args.output,
    )


def search_cells(parser: ArgumentParser) -> CommandHandler:
    """Search an IVF index for the approximate nearest neighbors of each query vector."""
    _add_vector_args(parser)
    parser.add_argument("--index", required=True, help="the output of index-cells")
    parser.add_argument("--top", type=int, default=10, help="hits per vector")
    parser.add_argument(
        "--recall", type=float, default=0.95, help="share of true ones to find"
    )
    return lambda spark, args: neighbors.find_passages(
        _read_vectors(spark, args), args.index, args.output, args.top, args.recall
    )


def index_images(parser: ArgumentParser) -> CommandHandler:
    """Embed a directory of images and write the embeddings and metadata to an LSH index."""
    parser.add_argument("--input", required=True, help="folder of images")
    parser.add_argument(
        "--metadata", help="JSON lines with each image's path in that folder"
    )
    options.add_model_args(parser, "model")

    def run(spark: SparkSession, args: Namespace) -> None:
        metadata_df = (
            read_table(spark, args.metadata, "jsonl") if args.metadata else None
        )
        neighbors.index_images(spark, args.input, args.output, args.model, metadata_df)

    return run


def link_neighbors(parser: ArgumentParser) -> CommandHandler:
    """Link each entry in an LSH index to its approximate nearest neighbors."""
    parser.add_argument(
        "--index", required=True, help="output of index-vectors or index-images"
    )
    parser.add_argument("--top", type=int, default=10, help="neighbours per entry")
    parser.add_argument(
        "--recall", type=float, default=0.9, help="chance to find a true one"
    )
    return lambda spark, args: neighbors.link_passages(
        spark, args.index, args.output, args.top, args.recall
    )


def generate_questions(parser: ArgumentParser) -> CommandHandler:
    """Generate test questions from randomly sampled chunks using a model (resumable)."""
    options.add_table_args(parser, "the output of chunk-documents")
    options.add_model_args(parser, "writer")
    options.add_threads_arg(parser)
    parser.add_argument("--size", type=int, default=100, help="questions to write")
    return lambda spark, args: qa_generation.generate_qa_pairs(
        options.table(spark, args),
        args.output,
        args.writer,
        args.size,
        threads=args.threads,
    )


def answer_questions(parser: ArgumentParser) -> CommandHandler:
    """Answer questions with a chat model, using the top-k chunks as context (resumable)."""
    options.add_table_args(parser, "table with a question column", "jsonl")
    options.add_model_args(parser, "embedder")
    options.add_model_args(parser, "chat")
    options.add_threads_arg(parser)
    parser.add_argument("--chunks", required=True, help="the output of chunk-documents")
    parser.add_argument(
        "--key", default="query_id", help="unique column of the questions"
    )
    parser.add_argument(
        "--folder", help="column with the folder that a question is about"
    )
    parser.add_argument("--top", type=int, default=3, help="chunks per question")

    def run(spark: SparkSession, args: Namespace) -> None:
        input_dfs = read_table(spark, args.chunks), options.table(spark, args)
        settings = args.key, args.folder, args.top, args.threads
        cited_answers.answer_questions(
            *input_dfs, args.output, args.embedder, args.chat, *settings
        )

    return run


def evaluate_answers(parser: ArgumentParser) -> CommandHandler:
    """Evaluate answers and their cited context with a judge model (resumable)."""
    options.add_table_args(
        parser, "table with question, answer, context and perhaps ground_truth"
    )
    options.add_model_args(parser, "judge")
    options.add_threads_arg(parser)
    parser.add_argument(
        "--key", default="query_id", help="unique column of the answers"
    )
    return lambda spark, args: cited_answers.evaluate_cited_answers(
        options.table(spark, args), args.output, args.judge, [args.key], args.threads
    )


def _add_document_args(parser: ArgumentParser) -> None:
    parser.add_argument("--input", required=True, help="folder of documents")
    parser.add_argument("--pattern", default="*", help="glob on file names")
    parser.add_argument(
        "--extensions", nargs="+", default=ChunkingSettings.extensions, help="to read"
    )
    parser.add_argument(
        "--chunk-size", type=int, default=ChunkingSettings.size, help="in words"
    )
    parser.add_argument(
        "--overlap", type=int, default=ChunkingSettings.overlap, help="in words"
    )


def _add_vector_args(parser: ArgumentParser) -> None:
    options.add_table_args(parser, "table of vectors")
    parser.add_argument("--key", required=True, help="unique column of the rows")
    parser.add_argument("--vector", default="embedding", help="column of the vectors")


def _read_vectors(spark: SparkSession, args: Namespace, *kept: str) -> DataFrame:
    return options.table(spark, args).select(
        *kept, *alias_columns({"id": args.key, "vector": args.vector})
    )


def _build_chunking(args: Namespace) -> ChunkingSettings:
    return ChunkingSettings(args.extensions, args.chunk_size, args.overlap)


COMMANDS = (
    chunk_documents,
    refresh_index,
    search_index,
    index_vectors,
    index_cells,
    search_cells,
    index_images,
    link_neighbors,
    generate_questions,
    answer_questions,
    evaluate_answers,
)
