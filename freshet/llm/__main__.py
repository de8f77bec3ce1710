"""Command-line interface: ``python -m freshet.llm <job> <input folder> [options]``."""

from argparse import ArgumentParser

from freshet import cli
from freshet.llm import jobs

if __name__ == "__main__":
    cli.main(parser=cli.add_job_commands(ArgumentParser(prog="freshet.llm"), jobs))
