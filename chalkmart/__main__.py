"""Makes the package runnable with `python -m chalkmart` and with `spark-submit`."""

from chalkmart.cli import main

if __name__ == "__main__":
    main()
