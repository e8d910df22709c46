"""Compile chat templates into closures.

Values known at compile time, such as special tokens and options, are constant-folded into the AST:
expressions are evaluated, dead branches are removed and adjacent literals are merged. Each remaining
node compiles to one Python closure, so rendering needs no parsing or tree traversal.
"""

import ast
import copy
import operator
from collections.abc import Callable, Collection, Iterator, Mapping
from typing import NamedTuple

from larder.llm.template_syntax import (
    FUNCTIONS,
    Assignment,
    Conditional,
    Generation,
    Loop,
    Node,
    Output,
    TemplateError,
    parse,
)

Scope = Mapping[str, object]

OPERATORS = {
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda item, items: item in items,
    ast.NotIn: lambda item, items: item not in items,
    ast.Not: operator.not_,
    ast.USub: operator.neg,
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    ast.Mod: lambda number, divisor: operator.index(number) % divisor,
}


class RenderResult(NamedTuple):
    """Rendered text and the (start, end) code point offsets of each outermost generation block."""

    text: str
    spans: list[tuple[int, int]]


def compile_template(
    source: str, variables: Collection[str], constants: Scope
) -> Callable[[Scope], RenderResult]:
    """Compile a template into a function that renders it from the values of `variables`.

    Malformed tags, disallowed syntax and unknown names are rejected here, before any data is read.
    Missing fields and variables that are not yet assigned evaluate to None, which renders as an
    empty string. Rendering raises `InputRejectedError` if the template calls raise_exception.
    """
    nodes = parse(source)
    initial_scope = {name: constants.get(name) for name in _assigned_names(nodes)}
    foldable = {
        name: value for name, value in constants.items() if name not in initial_scope
    }
    run = _compile_statements(
        fold_constants(nodes, foldable), frozenset([*variables, *initial_scope])
    )

    def render(scope: Scope) -> RenderResult:
        buffer = _RenderBuffer()
        run({**initial_scope, **scope}, buffer)
        return RenderResult("".join(buffer.parts), buffer.spans)

    return render


def fold_constants(nodes: list[Node], constants: Scope) -> list[Node]:
    """Return an equivalent template with everything that depends only on `constants` evaluated."""
    folded: list[Node] = []
    for node in (part for node in nodes for part in _fold_node(node, constants)):
        match folded[-1:], node:
            case _, Output(ast.Constant(value=None | "")):
                continue
            case [Output(ast.Constant(value=previous))], Output(
                ast.Constant(value=current)
            ):
                folded[-1] = Output(ast.Constant(f"{previous}{current}"))
            case _:
                folded.append(node)
    return folded


def _assigned_names(nodes: list[Node]) -> Iterator[str]:
    for node in nodes:
        match node:
            case Assignment(name):
                yield name
            case Generation(body) | Loop(body=body):
                yield from _assigned_names(body)
            case Conditional(_, body, else_body):
                yield from _assigned_names(body + else_body)


def _fold_node(node: Node, constants: Scope) -> Iterator[Node]:
    def fold_expression(expression: ast.expr) -> ast.expr:
        return _ConstantFolder(constants).visit(copy.deepcopy(expression))

    match node:
        case Output(value):
            yield Output(fold_expression(value))
        case Assignment(name, value):
            yield Assignment(name, fold_expression(value))
        case Generation(body):
            yield Generation(fold_constants(body, constants))
        case Loop(name, items, body):
            unshadowed = {
                key: value
                for key, value in constants.items()
                if key not in (name, "loop")
            }
            yield Loop(name, fold_expression(items), fold_constants(body, unshadowed))
        case Conditional(test, body, else_body):
            if isinstance(test := fold_expression(test), ast.Constant):
                yield from fold_constants(body if test.value else else_body, constants)
            else:
                yield Conditional(
                    test,
                    fold_constants(body, constants),
                    fold_constants(else_body, constants),
                )


class _ConstantFolder(ast.NodeTransformer):
    def __init__(self, constants: Scope):
        self._constants = constants

    def visit(self, node: ast.AST) -> ast.AST:
        if isinstance(node, ast.expr):
            names = {
                child.id for child in ast.walk(node) if isinstance(child, ast.Name)
            }
            called_names = {
                child.func.id for child in ast.walk(node) if isinstance(child, ast.Call)
            }
            if (
                names - called_names <= self._constants.keys()
                and "raise_exception" not in called_names
            ):
                return ast.Constant(
                    _value(node, self._constants.keys())(self._constants)
                )
        return self.generic_visit(node)


class _RenderBuffer:
    def __init__(self):
        self.parts: list[str] = []
        self.spans: list[tuple[int, int]] = []
        self.length = 0


def _compile_statements(
    nodes: list[Node], names: frozenset[str]
) -> Callable[[Scope, _RenderBuffer], None]:
    statements = [_compile_statement(node, names) for node in nodes]

    def run_all(scope: Scope, buffer: _RenderBuffer) -> None:
        for statement in statements:
            statement(scope, buffer)

    return statements[0] if len(statements) == 1 else run_all


def _compile_statement(
    node: Node, names: frozenset[str]
) -> Callable[[Scope, _RenderBuffer], None]:
    match node:
        case Output(expression):
            return _compile_output(_value(expression, names))
        case Assignment(name, expression):
            value_fn = _value(expression, names)
            return lambda scope, buffer: scope.update({name: value_fn(scope)})
        case Generation(body):
            return _compile_generation(_compile_statements(body, names))
        case Loop(name, items, body):
            return _compile_loop(
                name,
                _value(items, names),
                _compile_statements(body, names | {name, "loop"}),
            )
        case Conditional(test, body, else_body):
            test_fn = _value(test, names)
            then_fn = _compile_statements(body, names)
            else_fn = _compile_statements(else_body, names)
            return lambda scope, buffer: (then_fn if test_fn(scope) else else_fn)(
                scope, buffer
            )


def _compile_output(value_fn: Callable) -> Callable:
    def render_output(scope: Scope, buffer: _RenderBuffer) -> None:
        if (result := value_fn(scope)) is not None:
            buffer.parts.append(str(result))
            buffer.length += len(buffer.parts[-1])

    return render_output


def _compile_generation(body_fn: Callable) -> Callable:
    def render_generation(scope: Scope, buffer: _RenderBuffer) -> None:
        start = buffer.length
        span_index = len(buffer.spans)
        body_fn(scope, buffer)
        buffer.spans[span_index:] = [(start, buffer.length)]

    return render_generation


def _compile_loop(name: str, items_fn: Callable, body_fn: Callable) -> Callable:
    def render_loop(scope: Scope, buffer: _RenderBuffer) -> None:
        values = items_fn(scope) or ()
        for index, item in enumerate(values):
            loop = {
                "index0": index,
                "first": index == 0,
                "last": index == len(values) - 1,
            }
            body_fn({**scope, name: item, "loop": loop}, buffer)

    return render_loop


def _value(node: ast.expr | None, names: Collection[str]) -> Callable[[Scope], object]:
    def compile_call(
        function: Callable, *operands: ast.expr | None
    ) -> Callable[[Scope], object]:
        operand_fns = [_value(operand, names) for operand in operands]
        return lambda scope: function(
            *[operand_fn(scope) for operand_fn in operand_fns]
        )

    match node:
        case None:
            return lambda scope: None
        case ast.Constant(value):
            return lambda scope: value
        case ast.Name(name) if name in names:
            return operator.itemgetter(name)
        case ast.List(items):
            return compile_call(lambda *values: list(values), *items)
        case ast.Attribute(owner, field):
            return compile_call(lambda value: _get_item(value, field), owner)
        case ast.Subscript(owner, index):
            return compile_call(_get_item, owner, index)
        case ast.Slice(lower, upper, step):
            return compile_call(slice, lower, upper, step)
        case ast.Call(ast.Name(name), arguments):
            return compile_call(FUNCTIONS[name], *arguments)
        case ast.UnaryOp(op, operand):
            return compile_call(OPERATORS[type(op)], operand)
        case ast.BinOp(left, op, right) | ast.Compare(left, [op], [right]):
            return compile_call(OPERATORS[type(op)], left, right)
        case ast.IfExp(test, body, else_body):
            test_fn, then_fn, else_fn = (
                _value(child, names) for child in (test, body, else_body)
            )
            return lambda scope: then_fn(scope) if test_fn(scope) else else_fn(scope)
        case ast.BoolOp(op, [head, *tail]):
            head_fn = _value(head, names)
            tail_fn = _value(ast.BoolOp(op, tail) if len(tail) > 1 else tail[0], names)
            if isinstance(op, ast.And):
                return lambda scope: head_fn(scope) and tail_fn(scope)
            return lambda scope: head_fn(scope) or tail_fn(scope)
    raise TemplateError(f"{ast.unparse(node)} is unknown or not supported")


def _get_item(owner: object, key: object) -> object:
    """Look up a dict key, or index a list or string. Never accesses Python attributes."""
    if isinstance(owner, dict):
        return owner.get(key)
    if isinstance(owner, list | str) and isinstance(key, int):
        return owner[key] if -len(owner) <= key < len(owner) else None
    return (
        owner[key] if isinstance(owner, list | str) and isinstance(key, slice) else None
    )
