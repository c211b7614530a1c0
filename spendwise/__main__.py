"""``python -m spendwise <command>``: run a scheduled job (see ``spendwise.plans.cli``)."""

from spendwise.plans.cli import main

main()
