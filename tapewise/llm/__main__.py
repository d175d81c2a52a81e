"""Run ``python -m tapewise.llm --help`` to list the available commands."""

from tapewise.llm.commands import main

if __name__ == "__main__":
    main()
