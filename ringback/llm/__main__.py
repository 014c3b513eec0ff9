"""CLI entry point for the corpus jobs: ``python -m ringback.llm JOB TABLES_DIR [options]``."""

from ringback import cli, llm

if __name__ == "__main__":
    raise SystemExit(cli.main(packages=[llm]))
