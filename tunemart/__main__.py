"""Run a job from the command line: ``python -m tunemart --help``."""

from tunemart.cli import main

main()
