"""Command-line interface: ``python -m leasemill.llm JOB DATA_DIR [options]``."""

import json

from leasemill.cli import main
from leasemill.llm import queries

JOBS = (
    queries.quality_verdicts,
    queries.near_duplicates,
    queries.repeated_passages,
    queries.license_report,
    queries.secret_report,
    queries.source_mix,
    queries.bpe_round_trip,
    queries.document_fingerprints,
    queries.dialogues,
    queries.converted_archives,
)
OPTIONS = {
    "target": {
        "help": "new folder for the files that the job writes (default: one in spark.checkpoint.dir)"
    },
    "tokenizer_dir": {
        "help": "folder with the tokenizer's rank file (default: TOKENIZER_DIR)"
    },
    "threshold": {"type": float, "help": "least Jaccard similarity of two duplicates"},
    "weights": {
        "type": json.loads,
        "help": "JSON object with the target share of some or all sources",
    },
    "epochs": {"type": float, "help": "size of the mix, as a multiple of the corpus"},
    "seed": {"type": int, "help": "seed of the draws and of the shuffle"},
}

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS}, job_options=OPTIONS)
