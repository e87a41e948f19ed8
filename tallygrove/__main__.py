"""Run a job with `python -m tallygrove` or by passing this file to `spark-submit`."""

from tallygrove.cli import main

if __name__ == "__main__":
    main()
