"""Factor training: stratified stochastic gradient descent, least squares and hyperparameter tuning."""
