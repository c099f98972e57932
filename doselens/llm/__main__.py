"""Entry point for ``python -m doselens.llm``, which runs the library's CLI with the corpus jobs."""

from doselens.cli import main
from doselens.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
