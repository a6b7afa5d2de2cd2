"""Run one job: `python -m slopewise JOB --data DIR --output DIR`."""

from slopewise.cli import main

if __name__ == "__main__":
    main()
