"""DataFrame operators: distributed normal equations, least squares, evaluation."""
