"""The library's command line with the corpus jobs added: ``python -m foresift.llm run benchmark_leaks /data``."""

from foresift.catalog import job
from foresift.cli import main
from foresift.llm import queries

if __name__ == "__main__":
    for query in (
        queries.predicted_languages,
        queries.quality_outliers,
        queries.quality_grades,
        queries.ppm_scores,
        queries.deduplicated_lines,
        queries.repeated_span_removal,
        queries.near_duplicate_groups,
        queries.benchmark_leaks,
        queries.length_bucket_batches,
        queries.addressable_tokens,
        queries.token_counts,
        queries.source_divergence,
        queries.dataset_manifest,
    ):
        job(query)
    main()
