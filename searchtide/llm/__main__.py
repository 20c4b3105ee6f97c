"""``python -m searchtide.llm``: the corpus jobs on the command line."""

from searchtide.cli import main
from searchtide.llm import queries
from searchtide.plans.registry import get_module_jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(queries))
