"""Command-line entry point for the corpus reports: ``python -m notegauge.llm --help``."""

from notegauge import catalog, cli
from notegauge.llm import queries

if __name__ == "__main__":
    cli.main(
        commands={
            report.__name__: report for report in catalog.public_functions(queries)
        }
    )
