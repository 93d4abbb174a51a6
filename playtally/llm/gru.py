"""A bidirectional gated recurrent unit (GRU) network (Cho et al., 2014) that classifies each byte.

Inputs have shape (position, window), so each time step processes a whole batch of windows.
"""

from collections.abc import Iterator

import numpy as np

from playtally.llm.training import Parameters

# Pads positions outside a text. Its input weights are zero, so the initial state stays at zero.
PADDING = 256
_DIRECTIONS = (slice(None), slice(None, None, -1))
_UPDATE, _RESET, _CANDIDATE = range(3)


def initial_parameters(
    hidden: int, classes: int, random: np.random.Generator
) -> Parameters:
    """Initialise small random weights. Axis 0 is the direction for all parameters except `bias`."""
    input_weights = random.normal(0, 0.2, (2, 3, PADDING + 1, hidden))
    input_weights[:, _UPDATE] += 0.5
    input_weights[:, :, PADDING] = 0
    parameters = {
        "inputs": input_weights,
        "recurrent": random.normal(0, 0.3 / hidden**0.5, (2, 3, hidden, hidden)),
        "outputs": random.normal(0, 0.3, (2, classes, hidden)),
        "bias": np.zeros((classes, 1)),
    }
    return {name: value.astype(np.float32) for name, value in parameters.items()}


def _forward_steps(
    parameters: Parameters, direction: int, symbols: np.ndarray
) -> Iterator[tuple]:
    """Yield the hidden state, gate activations and candidate's recurrent term at each time step."""
    input_weights = parameters["inputs"][direction]
    recurrent_weights = parameters["recurrent"][direction]
    state = np.zeros((symbols.shape[1], input_weights.shape[-1]), input_weights.dtype)
    for step_symbols in symbols[_DIRECTIONS[direction]]:
        gates = input_weights.take(step_symbols, axis=1)
        recurrent_terms = state @ recurrent_weights
        # Compute the sigmoid via tanh, which is faster in NumPy.
        sigmoid_gates = gates[:_CANDIDATE]
        sigmoid_gates += recurrent_terms[:_CANDIDATE]
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates *= 0.5
        sigmoid_gates += 0.5
        candidate = gates[_CANDIDATE]
        candidate += gates[_RESET] * recurrent_terms[_CANDIDATE]
        np.tanh(candidate, out=candidate)
        state = state - candidate
        state *= gates[_UPDATE]
        state += candidate
        yield state, gates, recurrent_terms[_CANDIDATE]


def _softmax(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits


def predict_probabilities(parameters: Parameters, symbols: np.ndarray) -> np.ndarray:
    """Return class probabilities with shape (position, class, window)."""
    logits = np.tile(parameters["bias"], (len(symbols), 1, symbols.shape[1]))
    for direction, order in enumerate(_DIRECTIONS):
        output_weights = parameters["outputs"][direction]
        for step_logits, (state, _, _) in zip(
            logits[order], _forward_steps(parameters, direction, symbols)
        ):
            step_logits += output_weights @ state.T
    return _softmax(logits)


def compute_gradients(
    parameters: Parameters, symbols: np.ndarray, classes: np.ndarray
) -> Parameters:
    """Backpropagate the mean cross-entropy loss through time, given each symbol's target class."""
    valid_mask = symbols != PADDING
    logit_grads = predict_probabilities(parameters, symbols)
    logit_grads -= classes[:, None] == np.arange(logit_grads.shape[1])[:, None]
    logit_grads *= valid_mask[:, None] / valid_mask.sum()

    grads = {name: np.zeros_like(value) for name, value in parameters.items()}
    grads["bias"][:, 0] = logit_grads.sum(axis=(0, 2))
    for direction, order in enumerate(_DIRECTIONS):
        states, gates, recurrent_terms = map(
            np.stack, zip(*_forward_steps(parameters, direction, symbols))
        )
        prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])
        update, reset, candidate = gates.transpose(1, 0, 2, 3)
        # Derivatives of each new state with respect to the three gates' input and recurrent terms.
        d_candidate = (1 - update) * (1 - candidate**2)
        d_update = (prev_states - candidate) * 2 * update * (1 - update)
        d_reset = d_candidate * recurrent_terms * 2 * reset * (1 - reset)
        d_input = np.stack([d_update, d_reset, d_candidate], axis=1)
        d_recurrent = np.stack([d_update, d_reset, d_candidate * reset], axis=1)

        recurrent_transposed = parameters["recurrent"][direction].transpose(0, 2, 1)
        state_grads = (
            logit_grads[order].transpose(0, 2, 1) @ parameters["outputs"][direction]
        )
        for step in range(len(symbols) - 1, 0, -1):
            grad_via_gates = (
                (state_grads[step] * d_recurrent[step]) @ recurrent_transposed
            ).sum(axis=0)
            state_grads[step - 1] += state_grads[step] * update[step] + grad_via_gates

        grads["outputs"][direction] = (logit_grads[order] @ states).sum(axis=0)
        recurrent_grads = prev_states.transpose(0, 2, 1)[:, None] @ (
            state_grads[:, None] * d_recurrent
        )
        grads["recurrent"][direction] = recurrent_grads.sum(axis=0)
        input_grads = state_grads[:, None] * d_input
        flat_symbols = symbols[order].ravel()
        for gate, unit in np.ndindex(3, states.shape[-1]):
            symbol_grads = np.bincount(
                flat_symbols, input_grads[:, gate, :, unit].ravel(), PADDING + 1
            )
            grads["inputs"][direction, gate, :PADDING, unit] = symbol_grads[:PADDING]
    return grads
