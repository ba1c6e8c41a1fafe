from boxframe.cli import main
from boxframe.llm import queries
from boxframe.plans.catalog import collect_module_jobs

if __name__ == "__main__":
    main(jobs=collect_module_jobs(queries))
