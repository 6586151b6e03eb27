"""Run a corpus query from the command line: `python -m pulseloom.llm QUERY INPUT OUTPUT`."""

from pulseloom.cli import main
from pulseloom.llm import queries

QUERIES = (
    queries.page_texts,
    queries.archived_pages,
    queries.document_languages,
    queries.quality_verdicts,
    queries.quality_scores,
    queries.near_duplicate_groups,
    queries.benchmark_contamination,
    queries.formatted_chats,
    queries.token_digests,
    queries.document_shards,
)

if __name__ == "__main__":
    main(jobs={query.__name__: query for query in QUERIES})
