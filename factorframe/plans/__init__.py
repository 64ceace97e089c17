"""Query patterns shared by all operators for handling data skew, large inputs and executor loss."""
