"""Submit one job to a cluster; the same arguments as ``python -m slatework``.

    spark-submit --py-files slatework.zip scripts/run_job.py price_board /data/tables --out /data/out/board
"""

from slatework.__main__ import main

if __name__ == "__main__":
    main()
