import sys
from pathlib import Path

sys.path.insert(0, str(Path(__file__).parents[2]))  # the pipeline lies at the top of the repository
