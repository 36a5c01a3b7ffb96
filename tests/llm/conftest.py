import os
import sys

sys.path.insert(0, os.path.dirname(__file__))
# Python workers import the library as well
os.environ["PYTHONPATH"] = os.pathsep.join([os.getcwd(), os.environ.get("PYTHONPATH", "")])
