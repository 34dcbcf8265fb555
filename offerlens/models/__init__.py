"""View prediction models: logistic regression, boosted trees and a hybrid of the two."""
