"""riskloom: a Spark-native toolkit for tabular binary-risk scoring.

It profiles applicant tables, cleans and prepares features, trains a
class-weighted neural classifier across a cluster, evaluates it with exact
ROC and precision-recall analysis, scores batches or streams into an audit
log and answers questions about the history of training runs.  Every job is
a Spark DataFrame plan; only small statistics and model weights reach the
Spark driver.
"""

__version__ = "0.1.0"
