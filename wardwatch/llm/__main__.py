"""Entry point for `python -m wardwatch.llm`."""

from wardwatch.llm.cli import main

if __name__ == "__main__":
    main()
