"""Run a text job: ``python -m tablewright.llm JOB DATA_DIR``. Without arguments, list the jobs."""

from tablewright.cli import main
from tablewright.llm import (
    chat,
    decontamination,
    exact_dedup,
    language,
    mixing,
    near_dedup,
    quality,
    spelling,
    tokens,
    top_k,
    whitening,
)

JOBS = [
    language.language_id,
    quality.quality_scores,
    exact_dedup.exact_copies,
    exact_dedup.repeated_lines,
    near_dedup.near_copies,
    decontamination.benchmark_overlap,
    mixing.source_mix,
    chat.chat_texts,
    tokens.token_counts,
    tokens.token_files,
    spelling.spelling_variants,
    top_k.top_matches,
    whitening.whitened_embeddings,
]

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
