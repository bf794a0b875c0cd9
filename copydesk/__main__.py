"""Run a job from the command line: `python -m copydesk --help`."""

from copydesk.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
